"""Jobs over landed files: line scans of a landing folder, whole-file text,
raw bytes, and a text sink that replaces what a path held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sinks.files import write_text
from changeflow.sources.files import decode_utf8, list_files, read_files

LINE_END = r"\r\n|\r|\n"


def text_dir_scan(spark: SparkSession, inbox: str) -> DataFrame:
    """Lines of every file directly inside the day folders of ``inbox``; subfolders skipped.

    Lines split on '\\n' with one trailing '\\r' removed; a final newline adds no line.
    """
    files = read_files(list_files(spark, inbox, depth=1))
    text = decode_utf8(F.col("content"))
    body = F.when(F.col("_t").endswith("\n"), F.expr("substring(_t, 1, length(_t) - 1)")).otherwise(F.col("_t"))
    lines = files.select("path", text.alias("_t")).where(F.col("_t") != "") \
                 .select("path", F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"),
                        F.regexp_replace("line", r"\r\z", "").alias("line"))


def whole_file_scan(spark: SparkSession, root: str, keep_line_ends: bool = False) -> DataFrame:
    """Each file under ``root`` as one string: line ends dropped, or every line ended by '\\n'."""
    files = read_files(list_files(spark, root))
    text = decode_utf8(F.col("content"))
    trimmed = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    if keep_line_ends:
        out = F.when(text == "", F.lit("")).otherwise(F.concat(F.regexp_replace(trimmed, LINE_END, "\n"), F.lit("\n")))
    else:
        out = F.regexp_replace(trimmed, LINE_END, "")
    return files.select("path", out.alias("text"))


def binary_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as exact bytes with its size and modification time."""
    return read_files(list_files(spark, root)).select(
        "path", "modification_time", "length", "content")


def text_sink(spark: SparkSession, values: DataFrame, path: str) -> DataFrame:
    """Replace whatever ``path`` held with one line per value; returns the read-back lines."""
    write_text(values.select(F.col(values.columns[0]).cast("string").alias("value")), path)
    return spark.read.option("lineSep", "\n").text(path)
