"""Printing of rows where they are."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row


def print_lines(lines: DataFrame) -> None:
    """Print the single column of ``lines``, each task to the output of its own worker; no row passes the driver."""
    def show(rows: Iterator[Row]) -> None:
        for row in rows:
            print(row[0])

    lines.foreachPartition(show)
