"""Landed files, listed and read by tasks.

Spark's file sources leave out empty files and names starting with '_' or '.'.
Here every file counts. Folders are listed one level at a time, each level by
many tasks, so that neither paths nor contents pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read

ENTRIES = "path string, folder boolean, modification_time timestamp, length bigint"


def _locate(path: str) -> tuple:
    """File system of ``path``, its name there, and what stands before such names in full paths."""
    from pyarrow import fs
    url = urlparse(path)
    if url.scheme in ("", "file"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/"), "file:"
    system, name = fs.FileSystem.from_uri(path)
    return system, name, path.removesuffix(name)


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs
    for batch in batches:
        for path in batch["path"]:
            system, name, before = _locate(path)
            found = system.get_file_info(fs.FileSelector(name))
            yield pd.DataFrame({
                "path": [before + f.path for f in found],
                "folder": [f.type == fs.FileType.Directory for f in found],
                "modification_time": pd.to_datetime([f.mtime_ns for f in found], utc=True).as_unit("us"),
                "length": pd.array([f.size for f in found], dtype="Int64")})


def list_files(spark: SparkSession, root: str, depth: int | None = None) -> DataFrame:
    """``path, modification_time, length`` of the files exactly ``depth`` folders below ``root``, or at any depth."""
    run, level = run_folder(spark, "listing"), 0
    folders = spark.createDataFrame([(root.rstrip("/"),)], "path string")
    while True:
        found = write_and_read(spark, folders.mapInPandas(_entries, ENTRIES), f"{run}/level={level}")
        folders = found.where("folder").select("path")
        if level == depth or folders.isEmpty():
            break
        folders, level = folders.repartition("path"), level + 1
    files = spark.read.schema(ENTRIES + ", level int").parquet(run).where("not folder")
    if depth is not None:
        files = files.where(F.col("level") == depth)
    return files.select("path", "modification_time", "length")


def _read_one(path: str) -> bytes:
    system, name, _ = _locate(path)
    with system.open_input_stream(name, compression=None) as f:
        return f.read()


def read_files(listing: DataFrame) -> DataFrame:
    """``path, modification_time, length, content`` of every listed file, read by tasks."""
    @F.pandas_udf(BinaryType())
    def content(paths: pd.Series) -> pd.Series:
        return paths.map(_read_one)

    return listing.repartition("path").withColumn("content", content("path"))


def decode_utf8(content) -> F.Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))
