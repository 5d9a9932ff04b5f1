"""Labelling table access requests as they arrive on a stream.

Redelivered requests are dropped by a streaming deduplication on
``request_id`` whose state is kept in the query's checkpoint, so a request
is output once across micro-batches and across a stop and restart. The
label itself is a projection (``lendwise.operators.access.is_allowed``).

The deduplication keeps one key per request ever seen. Bounding it with a
watermark would drop a request whose first delivery arrives later than the
watermark delay, so the state is left unbounded; on large logs run it with
the RocksDB state store provider, which keeps that state on local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lendwise import schema
from lendwise.operators.access import is_allowed
from lendwise.sources.tables import table_glob


def start_access_stream(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    source: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start labelling the access log under ``tables_dir`` (or ``source``).

    Appends labelled rows to ``root/labelled`` with progress in
    ``root/checkpoint``; returns the started query.
    """
    path = source if source is not None else table_glob(tables_dir, "access_log")
    reader = spark.readStream.schema(schema.ACCESS_LOG)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    labelled = (
        reader.parquet(path)
        .dropDuplicates(["request_id"])
        .withColumn("allowed", is_allowed(F.col("session_role"), F.col("table_name"), F.col("action")))
    )
    root = root.rstrip("/")
    return (
        labelled.writeStream.format("parquet")
        .option("path", f"{root}/labelled")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
