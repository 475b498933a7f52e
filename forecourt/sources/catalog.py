"""Catalog-backed store: a namespace of tables and views that can be queried by name in SQL.

Base tables with a listing_id are bucketed on it, so joins between them avoid a shuffle.
"""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.errors import ConfigurationError
from forecourt.schema import FACT, STORE_TABLES, TABLES, VIEWS, Table
from forecourt.sources import fact, files
from forecourt.sources.folders import WHOLE, TableFolder
from forecourt.sources.store import BUCKETS_FOLDER, ParquetStore

BYTES_PER_BUCKET = 256 << 20


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_bucketed(table: Table) -> bool:
    return table is not FACT and "listing_id" in table.columns


def constraint_properties(table: Table) -> dict[str, str]:
    """Return table properties describing the constraints enforced on ``table`` at load time."""
    properties = {"constraint.primary_key": ", ".join(table.key)}
    properties |= {f"constraint.unique.{name}": name for name in table.unique}
    properties |= {
        f"constraint.default.{name}": value for name, value in table.defaults.items()
    }
    for fk in table.foreign_keys:
        properties[f"constraint.foreign_key.{fk.column}"] = (
            f"{fk.parent} ON DELETE {fk.on_delete}"
        )
    for name, check in table.checks.items():
        properties[f"constraint.check.{name}"] = check.sql(name, "year(current_date())")
    return properties


def estimate_bucket_count(spark: SparkSession, paths: Iterable[str]) -> int:
    """Estimate a store's bucket count (at least one per core), sizing its largest table from the data at ``paths``."""
    total_bytes = sum(files.size(spark, path) for path in paths)
    return max(
        math.ceil(total_bytes / BYTES_PER_BUCKET), spark.sparkContext.defaultParallelism
    )


class CatalogStore(ParquetStore):
    """A store registered in ``namespace``, with its data files under ``location``.

    ``buckets`` applies only to a new location and is persisted there. Compute it from the input data
    with ``estimate_bucket_count``, as the setup job and the CLI commands do.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        buckets: int | None = None,
    ):
        if not (namespace.isascii() and namespace.isidentifier()):
            raise ConfigurationError(
                f"A namespace may hold only letters, digits and underscores: {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self.location = files.qualify_path(spark, str(location))
        bucket_markers = files.children(spark, f"{self.location}/{BUCKETS_FOLDER}")
        if not bucket_markers and any(
            files.exists(spark, f"{self.location}/{table.dataset}")
            for table in STORE_TABLES
        ):
            raise ConfigurationError(
                f"{location} holds a store that isn't in a catalog; copy it to a new location"
            )
        self.buckets = (
            int(bucket_markers[0])
            if bucket_markers
            else buckets or estimate_bucket_count(spark, [])
        )
        self.fact_path = f"{self.location}/{FACT.dataset}"

    def create(self) -> "CatalogStore":
        """Create the namespace and any missing tables, and create or replace the views."""
        files.make_folder(
            self.spark, f"{self.location}/{BUCKETS_FOLDER}/{self.buckets}"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {_quote_literal(self.location)}"
        )
        for table in STORE_TABLES:
            if not self.spark.catalog.tableExists(self._identifier(table.name)):
                self._create_table(table)
        for name, query in VIEWS.items():
            view_sql = query.format(schema=self.namespace, double="DOUBLE")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._identifier(name)} AS {view_sql}"
            )
        return self

    def use(self) -> None:
        """Set this as the session's current namespace so that SQL can use unqualified table and view names."""
        self.spark.catalog.setCurrentDatabase(self.namespace)

    def __getitem__(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(self._identifier(name))
        return self.spark.table(self._identifier(name))

    def __iter__(self):
        return (table.name for table in STORE_TABLES)

    def append(self, name: str, rows: DataFrame) -> None:
        self._arranged(TABLES[name], rows).write.insertInto(self._identifier(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        table = TABLES[name]
        identifier = self._identifier(name)
        if table is FACT:
            raise ValueError("The fact table is refreshed year by year, not replaced")
        path = self._table_location(table, following=True)
        writer = (
            self._arranged(table, rows).write.mode("overwrite").option("path", path)
        )
        if _is_bucketed(table):
            writer = writer.bucketBy(self.buckets, "listing_id").sortBy("listing_id")
        writer.saveAsTable(f"{identifier}_next")
        self.spark.sql(f"ALTER TABLE {identifier} SET LOCATION {_quote_literal(path)}")
        self.spark.sql(f"DROP TABLE {identifier}_next")

    def register_fact_partitions(self) -> None:
        self.spark.catalog.recoverPartitions(self._identifier(FACT.name))

    def _identifier(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def _table_location(self, table: Table, following: bool = False) -> str:
        if table is FACT:
            return self.fact_path
        folder = TableFolder(self.spark, f"{self.location}/{table.dataset}", table.ddl)
        return f"{folder.path}/{WHOLE}={max(folder.last_number(), 0) + following}"

    def _arranged(self, table: Table, rows: DataFrame) -> DataFrame:
        rows = rows.select(*table.columns)
        if table is FACT:
            data_columns = [
                name for name in table.columns if name not in fact.PARTITION_COLUMNS
            ]
            return rows.select(
                *data_columns, fact.year_band(F.col("year")), "year"
            ).hint("rebalance", "year")
        return (
            rows.repartition(self.buckets, "listing_id")
            if _is_bucketed(table)
            else rows
        )

    def _create_table(self, table: Table) -> None:
        columns = [
            f"{name} {dtype}"
            + (f" DEFAULT {table.defaults[name]}" if name in table.defaults else "")
            for name, dtype in table.columns.items()
        ]
        layout, location = "", self._table_location(table)
        if table is FACT:
            columns.append("year_band string")
            layout = f"PARTITIONED BY ({', '.join(fact.PARTITION_COLUMNS)})"
        elif _is_bucketed(table):
            layout = f"CLUSTERED BY (listing_id) SORTED BY (listing_id) INTO {self.buckets} BUCKETS"
        properties = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in constraint_properties(table).items()
        )
        files.make_folder(self.spark, location)
        # With the default commit algorithm, an append would also commit files left behind by a killed append.
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self._identifier(table.name)} ({", ".join(columns)}) USING parquet
            OPTIONS ('mapreduce.fileoutputcommitter.algorithm.version' = '2')
            {layout} LOCATION {_quote_literal(location)} TBLPROPERTIES ({properties})
            """)
        if table is FACT and files.children(self.spark, location):
            self.register_fact_partitions()
