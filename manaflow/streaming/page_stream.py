"""Landed result pages read as a stream, keeping each page's current records.

Each micro-batch adds its landings to a log under a key of its own, so one that
is retried after a failure replaces only what it wrote before. A page's current
landing is picked when the pages are read; nothing is rewritten and no page is
held in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.operators.pages import latest_landings, page_records
from manaflow.schemas import CARD_PAGE
from manaflow.sources.versioned import PartitionedLog
from manaflow.sources.warehouse import Warehouse
from manaflow.streaming.collection_stream import batch_key


def landings(wh: Warehouse) -> PartitionedLog:
    return PartitionedLog(wh.spark, wh.path("page_landings"), "batch", CARD_PAGE, T.StringType())


def run_page_stream(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Process every page file landed so far, then stop; returns the current records."""
    stream = (spark.readStream.schema(CARD_PAGE).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))

    def apply(batch: DataFrame, number: int) -> None:
        landings(wh).write(batch_key(spark, checkpoint, number), batch)

    query = (stream.writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_records(wh)


def current_records(wh: Warehouse) -> DataFrame:
    """One row per card record of each page's current landing."""
    return page_records(latest_landings(landings(wh).read())).select(
        "set_code", "request_uri", "position", F.col("record.id").alias("id"),
        F.col("record.name").alias("name"), F.col("record.layout").alias("layout"))
