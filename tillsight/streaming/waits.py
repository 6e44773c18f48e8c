"""Structured Streaming for queue wait times.

``ingest_wait_stream`` turns landed polls into wait samples and appends them
to the sample table every 30 seconds; the file sink and the checkpoint make
each poll's samples land exactly once, across restarts.  Bad bodies simply
give no samples.

``live_average_wait`` keeps the average-wait panel current: the stream holds
one (sum, count) per queue name as state and, after each trigger, the
complete top five is written to the panel table.  Every sample counts, late
or repeated, as in the batch panel.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.operators.waits import average_wait_from_sums, wait_samples
from tillsight.schemas import QUEUE_POLL_SCHEMA
from tillsight.sources.folders import complete_folders

POLL_INTERVAL = "30 seconds"


def read_poll_stream(spark: SparkSession, source: str, fmt: str = "json",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed polls as a stream of (poll_id, polled_at, landed_at, body), oldest files first."""
    reader = spark.readStream.schema(QUEUE_POLL_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(source).select(*QUEUE_POLL_SCHEMA.fieldNames())


def _trigger_kwargs(trigger: str | None) -> dict:
    if trigger is None or trigger == "availableNow":
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


def ingest_wait_stream(polls: DataFrame, sink: str, checkpoint: str,
                       trigger: str | None = POLL_INTERVAL) -> StreamingQuery:
    """Append the samples of a poll stream to the Parquet sample table at ``sink``.

    ``trigger`` is a processing-time interval (30 seconds by default) or
    ``"availableNow"`` to process what has landed and stop.
    """
    samples = wait_samples(polls)
    return (
        samples.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger_kwargs(trigger))
        .start(sink)
    )


def live_average_wait(polls: DataFrame, panel_path: str, checkpoint: str, size: int = 5,
                      trigger: str | None = POLL_INTERVAL) -> StreamingQuery:
    """Keep the ``size`` queues with the longest average wait current under ``panel_path``.

    State is one exact sum and one count per queue name.  After each trigger
    the complete top ``size`` is written to a new folder
    ``trigger=<batch id>/attempt=<id>``; ``current_panel`` reads the latest.
    Earlier panels are left in place, never deleted.
    """
    samples = wait_samples(polls).where(F.col("name").isNotNull())
    sums = samples.groupBy("name").agg(
        F.sum(F.col("wait").cast("decimal(38,0)")).alias("wait_sum"),
        F.count("wait").alias("wait_count"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{panel_path}/trigger={batch_id}/attempt=r{uuid.uuid4().hex[:12]}"
        average_wait_from_sums(batch, size).write.parquet(folder)

    return (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**_trigger_kwargs(trigger))
        .start()
    )


def current_panel(spark: SparkSession, panel_path: str) -> DataFrame:
    """The panel written by the latest trigger of ``live_average_wait``; no other is opened."""
    panels = complete_folders(spark, f"{panel_path}/trigger=*/attempt=*")
    if not panels:
        raise FileNotFoundError(f"no panel under {panel_path}")
    return spark.read.parquet(max(panels, key=lambda path: (int(re.search(r"/trigger=(\d+)/", path)[1]), path)))


def run_to_completion(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
