"""Jobs against the DuckDB statements kept beside them."""

import duckdb
import pytest

from changeflow.plans import cdc_feed, reference_sql, topics, user_info

JOBS = {
    "user_info_current_state": user_info.current_state,
    "cdc_change_counts": cdc_feed.change_counts,
    "cdc_redelivery_report": cdc_feed.redelivery_report,
    "keyed_partition_skew": topics.partition_skew,
}


def _norm(rows):
    return sorted((tuple("\0null" if v is None else str(v) for v in r) for r in rows))


@pytest.mark.parametrize("name", sorted(reference_sql.all_sql()))
def test_job_equals_reference_sql(spark, sf001, name):
    con = duckdb.connect()
    for t in ("user_info_snapshot", "binlog_events", "keyed_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    want = _norm(con.execute(reference_sql.load(name)).fetchall())
    pdf = JOBS[name](spark, sf001).toPandas()
    got = _norm(pdf.astype(object).where(pdf.notna(), None).itertuples(index=False))
    assert got == want
