"""Applying batches of collection change requests to the stored balances.

Each batch has a key that no other batch has, such as a stream's id with the
micro-batch's number. Its request statuses and its quantity changes are written
under that key, so running a batch again after a failure replaces what it wrote
before and counts nothing twice. A request id that another batch has handled
is skipped. Balances are the stored quantities plus all changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.operators import collection as CO
from manaflow.schemas import WAREHOUSE
from manaflow.sources.versioned import PartitionedLog
from manaflow.sources.warehouse import Warehouse

STATUS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("n_items", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])


def status_log(wh: Warehouse) -> PartitionedLog:
    return PartitionedLog(wh.spark, wh.path("collection_status"), "batch", STATUS, T.StringType())


def delta_log(wh: Warehouse) -> PartitionedLog:
    return PartitionedLog(wh.spark, wh.path("collection_deltas"), "batch",
                          WAREHOUSE["collection"], T.StringType())


def current_balances(wh: Warehouse) -> DataFrame:
    """The stored collection with every batch's changes added."""
    changes = delta_log(wh).read().groupBy("user_id", "card_id").agg(
        F.sum("quantity").alias("quantity"))
    return CO.merge_balances(wh.read("collection"), changes)


def handled_elsewhere(wh: Warehouse, batches: Callable[[str], bool]) -> DataFrame | None:
    """Ids of the requests that other batches than the named ones have handled; None if there are no others."""
    others = [key for key in status_log(wh).keys() if not batches(key)]
    return status_log(wh).read().filter(F.col("batch").isin(others)).select("request_id") if others else None


def apply_new_requests(fresh: DataFrame, wh: Warehouse, batch: str, handled: DataFrame | None) -> None:
    """Validate requests that occur once, but for the ``handled`` ones, and write the changes of the accepted ones."""
    if handled is not None:
        fresh = fresh.join(handled, "request_id", "left_anti")
    fresh = wh.stage(fresh, "requests")
    accounts, cards, sets = wh.read("account"), wh.read("card"), wh.read("card_set")
    status, items = CO.checked_requests(fresh, accounts, cards, sets)
    status_log(wh).write(batch, status)
    delta_log(wh).write(batch, CO.deltas_of_accepted(items, status_log(wh).version(batch)))


def apply_collection_batch(requests: DataFrame, wh: Warehouse, batch: str) -> None:
    """Validate one batch of requests and write the changes of the accepted ones."""
    apply_new_requests(CO.distinct_requests(requests), wh, batch, handled_elsewhere(wh, batch.__eq__))


def collection_update_batch(spark: SparkSession, requests: DataFrame, wh: Warehouse,
                            batch: str) -> DataFrame:
    """Apply one batch under its own key and return the new balances."""
    apply_collection_batch(requests, wh, batch)
    return current_balances(wh)
