"""changeflow: change-data capture and stream ingestion on Spark.

Turns database snapshots and binlog change feeds into change frames, upsert
topics, retract streams and current keyed tables; decodes, validates, routes
and fans out message topics; and lands application logs in daily archives.
Every job is a DataFrame (or Structured Streaming) plan over tables given by
path, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
