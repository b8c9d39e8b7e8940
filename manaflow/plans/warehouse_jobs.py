"""Jobs that write: each copies the stored snapshot in ``folder`` into a new
warehouse under the session's checkpoint folder and runs a plan against it.

Pointing :class:`Warehouse` at a live warehouse root instead runs the same
plans in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.operators.documents import DOCUMENT_COLUMNS, card_documents
from manaflow.operators.keys import rows_digest
from manaflow.plans import collection_batch as CB
from manaflow.plans import set_counts as SC
from manaflow.plans import sync_load as SL
from manaflow.plans import warehouse_load as WL
from manaflow.plans.load_jobs import LOAD_CHAIN_SQL
from manaflow.schemas import LOAD_ORDER
from manaflow.session import new_run_folder, written
from manaflow.sources import inputs
from manaflow.sources.warehouse import Warehouse, unique_name

GAME_NAME = "trading cards"


def snapshot_warehouse(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    return Warehouse.from_snapshot(spark, folder, new_run_folder(spark, purpose),
                                   game_name=GAME_NAME)


def full_load_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = snapshot_warehouse(spark, folder, "full-load")
    return WL.full_load(spark, inputs.card_feed(spark, folder), wh, game_name=GAME_NAME)


def set_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cards of each set after a load of the feed, and how many of them the load added.

    Shows which sets a feed has filled up. The stored cards are counted once, before the
    load; afterwards only the added ones are.
    """
    wh = snapshot_warehouse(spark, folder, "set-growth")
    before = SC.cards_per_set(wh).toDF("_code", "_before")
    WL.full_load(spark, inputs.card_feed(spark, folder), wh, game_name=GAME_NAME)
    return SC.cards_per_set(wh).join(before, F.col("shorthand").eqNullSafe(F.col("_code")), "left").select(
        "shorthand", "db_count", (F.col("db_count") - F.coalesce("_before", F.lit(0))).alias("added"))


SET_GROWTH_SQL = f"""WITH {LOAD_CHAIN_SQL}
SELECT s.shorthand, count(*) AS db_count, count(*) FILTER (c.is_new) AS added
FROM (SELECT card_set_id, false AS is_new FROM stored_cards
      UNION ALL SELECT card_set_id, true FROM new_cards) c
JOIN all_sets s ON c.card_set_id = s.id GROUP BY s.shorthand
"""


def incremental_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = snapshot_warehouse(spark, folder, "incremental-sync")
    return SL.incremental_sync(spark, inputs.set_catalog(spark, folder),
                               inputs.card_pages(spark, folder), wh, game_name=GAME_NAME)


def stamp_last_updated_job(spark: SparkSession, folder: str,
                           run_ts: dt.datetime | None = None) -> DataFrame:
    wh = snapshot_warehouse(spark, folder, "stamp")
    WL.full_load(spark, inputs.card_feed(spark, folder), wh, run_ts=run_ts, game_name=GAME_NAME)
    return wh.read("game")


def normalize_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return WL.normalize_feed(spark, inputs.card_feed(spark, folder),
                             new_run_folder(spark, "normalize-feed"))


def collection_update_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = snapshot_warehouse(spark, folder, "collection-batch")
    return CB.collection_update_batch(
        spark, inputs.stored(spark, folder, "collection_requests"), wh, unique_name())


def resume_full_load_job(spark: SparkSession, folder: str, stop_after: str = "card") -> DataFrame:
    """A load stopped after ``stop_after`` and run again, against one uninterrupted load.

    One row per warehouse table: its rows after the resumed load, after the
    single load, and whether both hold the same multiset of rows.
    """
    run_ts = dt.datetime.now(dt.timezone.utc)
    feed = inputs.card_feed(spark, folder)
    resumed = snapshot_warehouse(spark, folder, "resumed-load")
    try:
        WL.full_load(spark, feed, resumed, game_name=GAME_NAME, run_ts=run_ts, stop_after=stop_after)
    except WL.LoadInterrupted:
        pass
    WL.full_load(spark, feed, resumed, game_name=GAME_NAME, run_ts=run_ts)
    single = snapshot_warehouse(spark, folder, "single-load")
    WL.full_load(spark, feed, single, game_name=GAME_NAME, run_ts=run_ts)
    rows = []
    for table in LOAD_ORDER:
        a, b = rows_digest(resumed.read(table)), rows_digest(single.read(table))
        rows.append((table, a[0], b[0], a == b))
    return spark.createDataFrame(
        rows, "table string, rows_resumed long, rows_single long, identical boolean")


def card_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write a document for each stored card; returns them without their nested faces and links."""
    documents = card_documents(*(inputs.stored(spark, folder, name) for name in (
        "stored_cards", "stored_sets", "stored_set_types", "stored_faces", "stored_parts", "stored_type_lines",
        "stored_card_types")))
    return written(documents, "card-documents").select(*DOCUMENT_COLUMNS)
