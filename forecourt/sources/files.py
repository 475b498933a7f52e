"""Path utilities for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path including its file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, overwriting existing data, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
