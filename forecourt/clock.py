"""Clock utilities. Jobs take the current time as an argument so that runs are reproducible."""

from datetime import UTC, datetime

# Default as-of timestamp for named queries over archived data.
AS_OF = datetime(2026, 1, 15, 12, tzinfo=UTC)


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)
