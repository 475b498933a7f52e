"""A common interface to the listing tables, so that jobs can run on any storage backend."""

from abc import abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import ConfigurationError, InputError
from forecourt.schema import ARCHIVE_TABLES, FACT, LISTING_TABLES, TABLES
from forecourt.sources import files
from forecourt.sources.fact import read_fact
from forecourt.sources.folders import TableFolder
from forecourt.workspace import new_folder, run_concurrently

# A query's input tables: a folder path, a store, or DataFrames keyed by table name.
Source = str | PathLike | Mapping[str, DataFrame]
# A catalog-backed store records its bucket count as the name of the only entry in this folder.
BUCKETS_FOLDER = "_buckets"


class Store(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames. Each lookup returns the table's current state."""

    spark: SparkSession

    @abstractmethod
    def insert(self, dfs: Mapping[str, DataFrame]) -> None:
        """Insert rows into multiple tables, writing parent tables before child tables."""

    def frozen(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Snapshot the named tables. A Parquet DataFrame lists its files once, so later writes don't affect it."""
        return {name: self[name] for name in names}

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(list(iter(self)))


class ParquetStore(Store):
    """A non-transactional store that updates each table separately. The fact table is stored at ``fact_path``."""

    fact_path: str

    def register_fact_partitions(self) -> None:
        """Register year partitions written directly to ``fact_path``, if the store tracks partitions."""

    @abstractmethod
    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to one table."""

    @abstractmethod
    def replace(self, name: str, df: DataFrame) -> None:
        """Atomically overwrite a table with ``df``. An interruption leaves the old or the new data, never a mix."""

    def insert(self, dfs: Mapping[str, DataFrame]) -> None:
        parent_tables = [name for name in dfs if not TABLES[name].foreign_keys]
        for names in (
            parent_tables,
            [name for name in dfs if name not in parent_tables],
        ):
            run_concurrently(
                self.spark, lambda name: self.append(name, dfs[name]), names
            )


class FolderStore(ParquetStore):
    """A store that keeps its tables under one root folder.

    Each table is seeded from ``<dataset>.parquet``, or starts empty if that doesn't exist, and
    changes are written to the ``<dataset>`` folder. If ``base`` is given, tables are seeded from it
    instead: the store is then a shallow clone that shares the base's files and never modifies them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike,
        base: "FolderStore | None" = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base
        self.fact_path = f"{self.root}/{FACT.dataset}"

    def __getitem__(self, name: str) -> DataFrame:
        if name == FACT.name and files.exists(self.spark, self.fact_path):
            return read_fact(self.spark, self.fact_path)
        folder = self.folder(name)
        if TABLES[name] in ARCHIVE_TABLES and not folder.paths():
            raise InputError(f"There is no table {name} in {(self.base or self).root}")
        return folder.read()

    def append(self, name: str, df: DataFrame) -> None:
        self._writable(name).append(df.select(*TABLES[name].columns))

    def replace(self, name: str, df: DataFrame) -> None:
        self._writable(name).replace(df.select(*TABLES[name].columns))

    def folder(self, name: str) -> TableFolder:
        """Return the ``TableFolder`` that manages a table's files."""
        table = TABLES[name]
        path = f"{self.root}/{table.dataset}"
        if self.base is not None:
            seed_paths = self.base.folder(name).paths()
        else:
            seed_paths = (
                [f"{path}.parquet"]
                if files.exists(self.spark, f"{path}.parquet")
                else []
            )
        return TableFolder(self.spark, path, table.ddl, seed_paths)

    def _writable(self, name: str) -> TableFolder:
        if files.exists(self.spark, f"{self.root}/{BUCKETS_FOLDER}"):
            raise ConfigurationError(
                f"{self.root} holds catalog tables; change them through their namespace"
            )
        return self.folder(name)


def open_tables(spark: SparkSession, source: Source) -> Mapping[str, DataFrame]:
    """Return the tables in ``source``, each read with its declared schema."""
    if isinstance(source, Mapping):
        return source
    datasets = {
        name.removesuffix(".parquet") for name in files.children(spark, str(source))
    }
    if not any(table.dataset in datasets for table in TABLES.values()):
        raise InputError(f"There is no folder of tables at {source}")
    return FolderStore(spark, source)


def snapshot_listings(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Return a snapshot of the six listing tables in ``source``."""
    tables = open_tables(spark, source)
    names = [table.name for table in LISTING_TABLES]
    return (
        tables.frozen(names)
        if isinstance(tables, Store)
        else {name: tables[name] for name in names}
    )


def copy_store(spark: SparkSession, source: Source) -> FolderStore:
    """Clone ``source`` into the shared folder, for jobs that must not modify the original."""
    tables = open_tables(spark, source)
    root = new_folder(spark, "store")
    if isinstance(tables, FolderStore):
        return FolderStore(spark, root, base=tables)
    store_copy = FolderStore(spark, root)
    store_copy.insert({name: tables[name] for name in tables if name != FACT.name})
    return store_copy


def read_table(spark: SparkSession, name: str, data: str | DataFrame) -> DataFrame:
    """Return ``data`` if it is a DataFrame; otherwise read that Parquet path with the schema of table ``name``."""
    return (
        data
        if isinstance(data, DataFrame)
        else spark.read.schema(TABLES[name].ddl).parquet(data)
    )
