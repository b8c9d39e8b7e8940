"""Reconciling the warehouse with the upstream catalog and landed result pages.

Stale sets are worked out once, before anything is written. Incomplete sets
are backfilled in place, catalog sets new to the warehouse are added with
their set types, and the card records of the latest landed pages of the
stale sets are loaded as a bulk feed is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.operators import catalog as C
from manaflow.operators import loads as LD
from manaflow.operators import normalize as N
from manaflow.operators import pages as PG
from manaflow.schemas import LOAD_ORDER
from manaflow.sources.warehouse import Warehouse, unique_name
from manaflow.plans import set_counts as SC
from manaflow.plans.sync_jobs import backfill_set_table
from manaflow.plans.warehouse_load import check_card_sets, stamp_last_updated


def stale_page_records(pages: DataFrame, stale: DataFrame) -> DataFrame:
    """Full card records of the latest landed pages of the stale sets.

    A record without an id cannot be keyed and is left out of the load.
    """
    return (PG.page_records(PG.chosen_pages(pages, stale)).select("record.*")
            .filter(F.col("id").isNotNull()))


def incremental_sync(spark: SparkSession, catalog: DataFrame, pages: DataFrame, wh: Warehouse,
                     game_name: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Add new sets, backfill incomplete ones and load cards of stale sets.

    Returns rows added and updated per warehouse table. Broken page chains of
    the stale sets are written to ``<warehouse>/_reports/broken_page_chains``, and
    where their records without an id stand to ``_reports/records_without_id``. Everything
    that can fail the sync is checked before a warehouse table changes.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    catalog = wh.stage(catalog.distinct(), "catalog")
    if catalog.isEmpty():
        raise ValueError("the catalog has no set list; nothing was written")
    stale = wh.stage(C.sets_off_count(catalog, SC.cards_per_set(wh)), "stale-sets")
    codes = stale.select(F.col("code").alias("set_code")).distinct()
    PG.broken_page_chains(pages.join(codes, "set_code", "left_semi")).write.parquet(
        f"{wh.root}/_reports/broken_page_chains/run={unique_name()}")
    PG.page_records(PG.chosen_pages(pages, stale)).filter("record.id IS NULL").drop("record").write.parquet(
        f"{wh.root}/_reports/records_without_id/run={unique_name()}")
    records = wh.stage(stale_page_records(pages, stale), "page-records")
    one = wh.stage(N.one_record_per_id(records), "page-records-one-per-id")

    added = {t: 0 for t in LOAD_ORDER}
    updated = {t: 0 for t in LOAD_ORDER}

    new_types = LD.load_catalog_set_types(catalog, wh.read("card_set"), wh.read("set_type"))
    all_types = wh.read("set_type").select("id", "name").unionByName(new_types)
    new_sets = LD.load_catalog_sets(catalog, wh.read("card_set"), all_types)
    check_card_sets(one, wh, new_sets)
    new_types, new_sets = wh.stage(new_types, "new-set-types"), wh.stage(new_sets, "new-sets")
    updated["card_set"] = backfill_set_table(wh, catalog).count()

    def step(table: str, delta: DataFrame) -> None:
        added[table] = wh.add(table, delta)

    step("set_type", new_types)
    step("card_set", new_sets)
    step("rarity", LD.load_rarities(records, wh.read("rarity")))
    step("layout", LD.load_layouts(records, wh.read("layout")))
    step("card_type", LD.load_card_types(records, wh.read("card_type")))
    step("card", LD.load_cards(one, wh.read("card"), wh.read("card_set"), wh.read("rarity"),
                               wh.read("layout"), deduplicated=True))
    # The least id per source id, worked out once for the three child tables.
    ids = wh.stage(LD.card_ids(wh.read("card")).join(
        one.select(F.col("id").alias("source_id")), "source_id", "left_semi"), "card-ids")
    step("card_face", LD.load_card_faces(one, wh.read("card"), wh.read("card_face"), ids))
    step("card_part", LD.load_card_parts(one, wh.read("card"), wh.read("card_part"), ids))
    step("type_line", LD.load_type_lines(one, wh.read("card"), wh.read("card_type"),
                                         wh.read("type_line"), ids))
    if sum(added.values()) + sum(updated.values()) > 0:
        stamp_last_updated(wh, run_ts, game_name)
    return spark.createDataFrame([(t, added[t], updated[t]) for t in LOAD_ORDER],
                                 "table string, rows_added long, rows_updated long")
