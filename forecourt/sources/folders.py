"""A versioned Parquet table with atomic commits, so an interrupted job never exposes a partial write.

Each commit is a numbered subdirectory: ``part=N`` appends rows, and ``whole=N`` is a full snapshot at
version N. A commit becomes visible once Spark writes its ``_SUCCESS`` marker. Assumes one writer per table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources import files

PART = "part"
WHOLE = "whole"


class TableFolder:
    """A versioned table at ``path``. ``seed`` lists read-only Parquet paths holding its initial data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        seed: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.seed = seed

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self.spark.read.schema(self.schema).parquet(*self.paths(before))

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` and read it back. Reusing a ``version`` overwrites that append, so retries are idempotent."""
        return self._write(PART, df, version)

    def append_once(self, df: DataFrame, version: int) -> None:
        """Append ``df`` unless ``version`` is already committed. Use when a retry would compute different rows."""
        if not self.has(version):
            self.append(df, version)

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a full snapshot and read it back. ``df`` may be derived from this table."""
        return self._write(WHOLE, df, version)

    def paths(self, before: float = math.inf) -> list[str]:
        """Return the table's active directories, newest first. Any others are superseded and can be cleaned up."""
        active_paths = []
        for version, kind in self._changes():
            if version < before and self.has(version, kind):
                active_paths.append(f"{self.path}/{kind}={version}")
                if kind == WHOLE:
                    return active_paths
        return [*active_paths, *self.seed]

    def has(self, version: int, kind: str = PART) -> bool:
        """Return whether a write of the given ``kind`` was committed at ``version``."""
        return files.exists(self.spark, f"{self.path}/{kind}={version}/_SUCCESS")

    def last_number(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next(
            (version for version, kind in self._changes() if self.has(version, kind)),
            -1,
        )

    def _changes(self) -> list[tuple[int, str]]:
        entries = (
            name.partition("=") for name in files.children(self.spark, self.path)
        )
        # A snapshot sorts before an append with the same version, since it already includes the appended rows.
        return sorted(
            (
                (int(version), kind)
                for kind, _, version in entries
                if kind in (PART, WHOLE)
            ),
            reverse=True,
        )

    def _write(self, kind: str, df: DataFrame, version: int | None) -> DataFrame:
        version = self.last_number() + 1 if version is None else version
        return files.write_parquet(df, f"{self.path}/{kind}={version}")
