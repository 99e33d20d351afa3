"""Comparison helpers for tests."""

from __future__ import annotations

import duckdb


def rows_of(df, columns=None):
    pdf = df.toPandas()
    if columns:
        pdf = pdf[columns]
    return sorted(tuple(None if (v != v) else v for v in r) for r in pdf.itertuples(index=False))


def duckdb_rows(sql: str, data_dir: str, tables: list[str]):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


def scanned(df):
    """Paths of the tables that the plan of ``df`` scans, each as often as it is scanned."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    relations = [leaves.apply(n) for n in range(leaves.size())]
    return [r.relation().location().rootPaths().head().toUri().getPath() for r in relations if r.nodeName() == "LogicalRelation"]
