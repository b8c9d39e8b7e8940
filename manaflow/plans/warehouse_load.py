"""Loading a card feed into the warehouse, parents before children.

Every step computes the rows its table lacks from the warehouse as it is at
that moment, stages them, appends them and counts them. A load stopped
between tables is completed by running it again: tables already loaded gain
nothing, the rest gain what they lack.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from manaflow.operators import loads as LD
from manaflow.operators import normalize as N
from manaflow.schemas import LOAD_ORDER
from manaflow.session import written
from manaflow.sources.warehouse import Warehouse


class LoadInterrupted(RuntimeError):
    """Raised by a drill that stops a load after a given table."""


def check_card_sets(one: DataFrame, wh: Warehouse, new_sets: DataFrame) -> None:
    fresh = one.join(wh.read("card").select(F.col("source_id").alias("id")), "id", "left_anti")
    codes = wh.read("card_set").select("shorthand").unionByName(new_sets.select("shorthand"))
    missing = fresh.select("set").join(codes, fresh["set"] == codes["shorthand"], "left_anti")
    if missing.limit(1).count() > 0:
        raise ValueError("a card's set has no id; nothing was written")


def stamp_last_updated(wh: Warehouse, run_ts: dt.datetime, game_name: str) -> None:
    """Set ``last_updated`` of the named game to ``run_ts``; other games keep theirs."""
    stamp = F.when(F.col("name") == game_name, F.lit(run_ts).cast("timestamp"))
    wh.replace("game", wh.read("game").withColumn(
        "last_updated", F.coalesce(stamp, F.col("last_updated"))))


def full_load(spark: SparkSession, feed: DataFrame, wh: Warehouse, game_name: str,
              run_ts: dt.datetime | None = None, stop_after: str | None = None) -> DataFrame:
    """Load ``feed`` into ``wh``; returns rows added per table.

    Set, set type, rarity and layout keys are resolved before anything is
    written, so a card whose set has no id fails the load with no table
    changed. ``stop_after`` names a table after which the load stops, to
    rehearse a resumed load.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    one = wh.stage(N.one_record_per_id(feed), "feed-one-per-id")
    new_types = LD.load_set_types(feed, wh.read("set_type"))
    all_types = wh.read("set_type").select("id", "name").unionByName(new_types)
    new_sets = LD.load_sets(feed, wh.read("card_set"), all_types)
    check_card_sets(one, wh, new_sets)

    added: dict[str, int] = {}

    def step(table: str, delta: DataFrame) -> None:
        added[table] = wh.add(table, delta)
        if stop_after == table:
            raise LoadInterrupted(table)

    step("set_type", new_types)
    step("card_set", new_sets)
    step("rarity", LD.load_rarities(feed, wh.read("rarity")))
    step("layout", LD.load_layouts(feed, wh.read("layout")))
    step("card_type", LD.load_card_types(feed, wh.read("card_type")))
    step("card", LD.load_cards(one, wh.read("card"), wh.read("card_set"), wh.read("rarity"),
                               wh.read("layout"), deduplicated=True))
    # The least id per source id, worked out once for the three child tables.
    ids = wh.stage(LD.card_ids(wh.read("card")).join(
        one.select(F.col("id").alias("source_id")), "source_id", "left_semi"), "card-ids")
    step("card_face", LD.load_card_faces(one, wh.read("card"), wh.read("card_face"), ids))
    step("card_part", LD.load_card_parts(one, wh.read("card"), wh.read("card_part"), ids))
    step("type_line", LD.load_type_lines(one, wh.read("card"), wh.read("card_type"),
                                         wh.read("type_line"), ids))
    if sum(added.values()) > 0:
        stamp_last_updated(wh, run_ts, game_name)
    return spark.createDataFrame([(t, added[t]) for t in LOAD_ORDER],
                                 "table string, rows_added long")


def normalize_feed(spark: SparkSession, feed: DataFrame, out_folder: str) -> DataFrame:
    """Write the feed's eight relations as staging datasets; returns their row counts.

    The feed is read once and staged as Parquet, of which each relation reads its own
    columns. Rows are counted while they are written.
    """
    relations = {
        "cards": N.card_rows, "faces": N.card_faces, "parts": N.card_parts,
        "type_lines": N.card_type_tokens, "types": N.type_vocabulary,
        "rarities": N.distinct_rarities, "layouts": N.distinct_layouts,
        "sets": N.sets_from_cards,
    }
    staged = written(feed, "feed")
    counts = []
    for name, build in relations.items():
        counted = Observation()
        build(staged).observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(f"{out_folder.rstrip('/')}/{name}")
        counts.append((name, counted.get["rows"]))
    return spark.createDataFrame(counts, "relation string, n_rows long")
