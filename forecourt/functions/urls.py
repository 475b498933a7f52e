"""Advert URL helpers."""

from pyspark.sql import Column

from forecourt.functions.text import capture

SITE = "cars.example"
SITE_URL = f"https://{SITE}"


def listing_id_of(url: Column | str) -> Column:
    """Extract the id after '/item/', shared by all of an advert's URLs; return null if absent or on bigint overflow."""
    return capture(url, "/item/([0-9]+)").try_cast("bigint")
