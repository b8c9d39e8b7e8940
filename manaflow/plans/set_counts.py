"""Stored cards per set, kept up to date by counting only what was added since.

The card table grows by whole segments that never change. Each is counted once, and its
counts are written to ``<warehouse>/_counts/cards_per_set``. A later count reads those few rows and
the segments that no finished count covers yet, so it costs what the last loads
added, not what the warehouse holds. A count that was stopped leaves its segments to the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.operators import catalog as C
from manaflow.sources.warehouse import Warehouse, conform_table, finished_writes, unique_name

COUNTS = "part string, card_set_id long, n long"


def _counted(wh: Warehouse) -> DataFrame:
    runs = finished_writes(wh.spark, f"{wh.root}/_counts/cards_per_set/run=*")
    return wh.spark.read.schema(COUNTS).parquet(*runs) if runs else wh.spark.createDataFrame([], COUNTS)


def _parts(wh: Warehouse) -> list[str]:
    """The folders that make up the card table as it is now."""
    generation = wh.generation("card")
    stored = [wh.base["card"]] if generation == 0 and "card" in wh.base else []
    return stored + finished_writes(wh.spark, f"{wh.path('card')}/gen={generation}/seg=*")


def uncounted_parts(wh: Warehouse, parts: list[str] | None = None) -> list[str]:
    """Folders of the card table (or of ``parts``) that the next count has to read."""
    known = {r.part for r in _counted(wh).select("part").distinct().collect()}
    return [p for p in (_parts(wh) if parts is None else parts) if p not in known]


def cards_per_set(wh: Warehouse) -> DataFrame:
    """Stored cards per set code, as a recount of the whole card table would give them."""
    parts = _parts(wh)
    new = uncounted_parts(wh, parts)
    if new:
        cards = reduce(DataFrame.unionByName, [
            conform_table(wh.spark.read.parquet(p), "card").select(F.lit(p).alias("part"), "card_set_id") for p in new])
        # A row of its own marks each part as counted, be it empty.
        marks = wh.spark.createDataFrame([(p, None, 0) for p in new], COUNTS)
        cards.groupBy("part", "card_set_id").agg(F.count(F.lit(1)).alias("n")).unionByName(marks).coalesce(1).write.parquet(
            f"{wh.root}/_counts/cards_per_set/run={unique_name()}")
    current = wh.spark.createDataFrame([(p,) for p in parts], "part string")
    # Two counts at the same time may both have counted a part; their numbers are equal.
    once = _counted(wh).join(F.broadcast(current), "part", "left_semi").groupBy("part", "card_set_id").agg(F.max("n").alias("n"))
    return C.counts_by_code(once.groupBy("card_set_id").agg(F.sum("n").alias("_n")), wh.read("card_set"))
