"""Jobs that reconcile the stored warehouse with the upstream catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from manaflow.operators import catalog as C
from manaflow.session import new_run_folder
from manaflow.sources import inputs
from manaflow.sources.warehouse import Warehouse


def incomplete_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.incomplete_sets(inputs.stored(spark, folder, "stored_sets"))


def set_backfill_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.set_backfill_candidates(inputs.set_catalog(spark, folder),
                                     inputs.stored(spark, folder, "stored_sets"))


def backfill_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the set table of a warehouse over the snapshot; returns the changed sets."""
    wh = Warehouse.from_snapshot(spark, folder, new_run_folder(spark, "backfill-sets"))
    return backfill_set_table(wh, inputs.set_catalog(spark, folder))


def cards_per_set_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.cards_per_set(inputs.stored(spark, folder, "stored_cards"),
                           inputs.stored(spark, folder, "stored_sets"))


def stale_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.stale_sets(inputs.set_catalog(spark, folder),
                        inputs.stored(spark, folder, "stored_cards"),
                        inputs.stored(spark, folder, "stored_sets"))


def new_catalog_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.new_catalog_sets(inputs.set_catalog(spark, folder),
                              inputs.stored(spark, folder, "stored_sets"))


def set_sync_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.set_sync_status(inputs.set_catalog(spark, folder),
                             inputs.stored(spark, folder, "stored_sets"),
                             inputs.stored(spark, folder, "stored_cards"))


def unresolved_card_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.unresolved_card_sets(inputs.card_feed(spark, folder),
                                  inputs.stored(spark, folder, "stored_sets"))


def backfill_set_table(wh: Warehouse, catalog: DataFrame) -> DataFrame:
    """Rewrite the warehouse's set table with backfilled icons and release dates.

    Returns the sets that changed; other sets are written back unchanged.
    """
    changed = wh.stage(C.backfill_sets(wh.read("card_set"), catalog), "backfilled-sets")
    wh.replace("card_set", C.backfilled_set_table(wh.read("card_set"), catalog))
    return changed
