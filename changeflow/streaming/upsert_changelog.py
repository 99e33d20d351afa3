"""The upsert topic read as a stream and turned into a change log.

Per key, the state holds the last applied offset and row (as compact JSON,
null after a delete), with no timeout. Messages not newer than the stored
offset are ignored, so duplicates and replays emit nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from changeflow.functions.images import image_struct, is_json_object, row_json
from changeflow.session import run_folder
from changeflow.sources.tables import table_path
from changeflow.streaming.common import file_stream, run_to_end, state_on_disk

OUTPUT_SCHEMA = "key string, offset long, op string, before string, after string"
STATE_SCHEMA = "offset long, row string"


def _apply(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of one key. A message without a row deletes it.

    Keys are many and have few messages each, so what a call costs counts: only needed columns come in, and the frame that
    goes out takes values as they are instead of finding a type for each column.
    """
    stored_offset, stored_row = (state.get if state.exists else (None, None))
    rows = [row for part in batches for row in zip(part["offset"], part["row"])]
    out = []
    for offset, row in sorted(rows, key=itemgetter(0)):
        if stored_offset is not None and offset <= stored_offset:
            continue
        if row is None:
            if stored_row is not None:
                out.append((key[0], offset, "d", stored_row, None))
            stored_row = None
        elif stored_row is None:
            out.append((key[0], offset, "c", None, row))
            stored_row = row
        elif row != stored_row:
            out.append((key[0], offset, "u", stored_row, row))
            stored_row = row
        stored_offset = offset
    state.update((int(stored_offset), stored_row))
    if out:
        yield pd.DataFrame(out, columns=["key", "offset", "op", "before", "after"], dtype=object)


def changelog_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Run the stream over all available messages; return the collected change log."""
    base = work_dir or run_folder(spark, "upsert_changelog_stream")
    msgs = file_stream(spark, table_path(data_dir, "ods_user_info"), max_files)
    text = F.col("value").cast("string")
    deleted = F.col("value").isNull() | (F.octet_length("value") == 0)
    decoded = msgs.select(F.col("key").cast("string").alias("key"), "offset",
                          F.when(~deleted, row_json(image_struct(text))).alias("row"),
                          (deleted | is_json_object(text)).alias("good")).where("good").drop("good")
    out = decoded.groupBy("key").applyInPandasWithState(
        _apply, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def start():
        query = (out.writeStream.format("parquet").option("path", f"{base}/out")
                .option("checkpointLocation", f"{base}/checkpoint").outputMode("append")
                .trigger(availableNow=True))
        with state_on_disk(spark):
            return query.start()

    run_to_end(start)
    return spark.read.parquet(f"{base}/out")
