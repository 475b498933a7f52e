"""Used-car adverts on Spark: from stored pages to a normalised store and market reports."""

__version__ = "0.1.0"
