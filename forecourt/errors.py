"""Exceptions that callers can handle."""


class ConfigurationError(ValueError):
    """A required job setting is missing."""


class InputError(ValueError):
    """An input file or one of its required columns is missing."""


class IntegrityError(Exception):
    """A change would violate a key, foreign key or check constraint of the store, so nothing was written."""
