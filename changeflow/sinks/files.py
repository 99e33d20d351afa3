"""File sinks. Outputs go to folders the caller names; nothing is appended in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table, replacing whatever the path held."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` as a table and return it read back (cuts lineage).

    The schema is known, so no file is opened to find it, and a table without rows or files can be read too.
    """
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)


def newest_version(spark: SparkSession, path: str) -> int:
    """Number of the last complete ``version-<number>`` below ``path``, 0 if there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    done = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "version-*/_SUCCESS"))
    return max((int(f.getPath().getParent().getName().partition("-")[2]) for f in done or []), default=0)


def write_text(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with one line per row of the single string column of ``df``."""
    w = df.write.mode("overwrite").option("lineSep", "\n")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)
