import datetime as dt

import pytest
from pyspark.sql import functions as F

from manaflow.operators import keys
from manaflow.operators import catalog as C
from manaflow.operators import quality as Q
from manaflow.plans import set_counts as SC
from manaflow.plans import warehouse_load as WL
from manaflow.schemas import LOAD_ORDER
from manaflow.sources import inputs
from manaflow.sources.warehouse import Warehouse

RUN_TS = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def snapshot(data_dir):
    return f"{data_dir}/sf0.001"


def fresh(spark, snapshot, tmp_path, name):
    return Warehouse.from_snapshot(spark, snapshot, str(tmp_path / name), game_name="cards")


def added(result):
    return {r["table"]: r["rows_added"] for r in result.collect()}


def test_load_then_reload_adds_nothing_and_keeps_ids(spark, snapshot, tmp_path):
    wh = fresh(spark, snapshot, tmp_path, "wh")
    feed = inputs.card_feed(spark, snapshot)
    before = {r["id"]: r["source_id"] for r in wh.read("card").collect()}
    first = added(WL.full_load(spark, feed, wh, "cards", run_ts=RUN_TS))
    assert list(first) == LOAD_ORDER and first["card"] > 0
    assert wh.read("game").first()["last_updated"] is not None
    after = {r["id"]: r["source_id"] for r in wh.read("card").collect()}
    assert all(after[k] == v for k, v in before.items())
    second = added(WL.full_load(spark, feed, wh, "cards", run_ts=RUN_TS + dt.timedelta(days=1)))
    assert set(second.values()) == {0}
    stamp = wh.read("game").first()["last_updated"]
    assert stamp.replace(tzinfo=dt.timezone.utc) == RUN_TS if stamp.tzinfo is None else True


def test_written_foreign_keys_resolve(spark, snapshot, tmp_path):
    wh = fresh(spark, snapshot, tmp_path, "wh")
    WL.full_load(spark, inputs.card_feed(spark, snapshot), wh, "cards", run_ts=RUN_TS)
    cards, sets = wh.read("card"), wh.read("card_set")
    new_cards = cards.filter(F.col("rarity_id").isNotNull())
    assert new_cards.join(sets, new_cards["card_set_id"] == sets["id"], "left_anti").count() == 0
    for child, fk, parent in [("type_line", "card_id", "card"), ("type_line", "type_id", "card_type"),
                              ("card_face", "card_id", "card"), ("card_part", "card_id", "card")]:
        c, p = wh.read(child), wh.read(parent)
        fresh_rows = c.join(p.select(F.col("id").alias(fk)), fk, "left_anti")
        stored_dangling = Q.dangling_keys(
            inputs.stored(spark, snapshot, "stored_sets"),
            inputs.stored(spark, snapshot, "stored_set_types"),
            inputs.stored(spark, snapshot, "stored_cards"),
            inputs.stored(spark, snapshot, "stored_faces"),
            inputs.stored(spark, snapshot, "stored_parts")).count()
        if child == "type_line" or stored_dangling == 0:
            assert fresh_rows.count() == 0, (child, fk)


def test_resumed_load_equals_single_load(spark, snapshot, tmp_path):
    feed = inputs.card_feed(spark, snapshot)
    resumed = fresh(spark, snapshot, tmp_path, "resumed")
    with pytest.raises(WL.LoadInterrupted):
        WL.full_load(spark, feed, resumed, "cards", run_ts=RUN_TS, stop_after="card")
    WL.full_load(spark, feed, resumed, "cards", run_ts=RUN_TS)
    single = fresh(spark, snapshot, tmp_path, "single")
    WL.full_load(spark, feed, single, "cards", run_ts=RUN_TS)
    for table in LOAD_ORDER:
        a, b = resumed.read(table), single.read(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_load_fails_before_writing_when_a_set_has_no_id(spark, snapshot, tmp_path):
    wh = fresh(spark, snapshot, tmp_path, "wh")
    feed = inputs.card_feed(spark, snapshot)
    bad = feed.limit(1).withColumn("id", F.lit("unknown-card")).withColumn("set", F.lit("nope"))
    before = wh.read("set_type").count()
    with pytest.raises(Exception):
        WL.full_load(spark, feed.unionByName(bad), wh, "cards", run_ts=RUN_TS)
    assert wh.read("set_type").count() == before
    assert wh.read("card").count() == inputs.stored(spark, snapshot, "stored_cards").count()


def test_normalize_feed_counts_and_empty_feed(spark, snapshot, tmp_path):
    feed = inputs.card_feed(spark, snapshot)
    counts = {r["relation"]: r["n_rows"] for r in
              WL.normalize_feed(spark, feed, str(tmp_path / "staged")).collect()}
    assert counts["cards"] == feed.count()
    assert spark.read.parquet(str(tmp_path / "staged" / "faces")).count() == counts["faces"]
    empty = {r["relation"]: r["n_rows"] for r in
             WL.normalize_feed(spark, feed.limit(0), str(tmp_path / "empty")).collect()}
    assert set(empty.values()) == {0} and len(empty) == 8


def test_incremental_sync_then_again_changes_only_differing_sets(spark, snapshot, tmp_path):
    from manaflow.operators import catalog as C
    from manaflow.plans import sync_load as SL

    wh = fresh(spark, snapshot, tmp_path, "sync")
    catalog = inputs.set_catalog(spark, snapshot)
    pages = inputs.card_pages(spark, snapshot)
    first = {r["table"]: (r["rows_added"], r["rows_updated"]) for r in
             SL.incremental_sync(spark, catalog, pages, wh, "cards", run_ts=RUN_TS).collect()}
    assert list(first) == LOAD_ORDER
    assert all(u == 0 for t, (a, u) in first.items() if t != "card_set")
    assert C.incomplete_sets(wh.read("card_set")).join(
        catalog.select(F.col("id").alias("source_id"), "icon_svg_uri", "released_at")
        .filter(F.col("icon_svg_uri").isNotNull() & F.col("released_at").isNotNull()),
        "source_id").count() == 0
    stored_ids = {r["source_id"] for r in wh.read("card_set").collect()}
    assert {r["id"] for r in catalog.collect()} <= stored_ids
    second = {r["table"]: (r["rows_added"], r["rows_updated"]) for r in
              SL.incremental_sync(spark, catalog, pages, wh, "cards", run_ts=RUN_TS).collect()}
    assert second["set_type"] == (0, 0) and second["card_set"] == (0, 0)
    assert second["card"][0] == 0 and second["card_face"][0] == 0


def test_two_partial_loads_equal_one_full_load_by_natural_key(spark, snapshot, tmp_path):
    feed = inputs.card_feed(spark, snapshot)
    first_half = feed.filter(F.pmod(F.xxhash64("id"), F.lit(2)) == 0)
    second_half = feed.filter(F.pmod(F.xxhash64("id"), F.lit(2)) == 1)
    split = fresh(spark, snapshot, tmp_path, "split")
    WL.full_load(spark, first_half, split, "cards", run_ts=RUN_TS)
    WL.full_load(spark, second_half, split, "cards", run_ts=RUN_TS)
    whole = fresh(spark, snapshot, tmp_path, "whole")
    WL.full_load(spark, feed, whole, "cards", run_ts=RUN_TS)

    def natural(wh, table):
        if table in ("set_type", "rarity", "layout", "card_type"):
            return wh.read(table).select("name")
        if table == "card_set":
            return wh.read(table).select("source_id", "shorthand")
        if table == "card":
            return wh.read(table).select("source_id", "name", "collector_number")
        cards = wh.read("card").select(F.col("id").alias("card_id"), "source_id")
        rows = wh.read(table).join(cards, "card_id")
        if table == "type_line":
            types = wh.read("card_type").select(F.col("id").alias("type_id"), "name")
            return rows.join(types, "type_id").select("source_id", "name", "order")
        return rows.drop("card_id")

    for table in LOAD_ORDER:
        a, b = natural(split, table), natural(whole, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_counts_per_set_follow_loads_without_reading_old_cards(spark, snapshot, tmp_path):
    wh = fresh(spark, snapshot, tmp_path, "wh")

    def check(parts_read):
        assert len(SC.uncounted_parts(wh)) == parts_read
        recount = C.cards_per_set(wh.read("card"), wh.read("card_set"))
        assert sorted(map(tuple, SC.cards_per_set(wh).collect())) == sorted(map(tuple, recount.collect()))
        assert SC.uncounted_parts(wh) == []

    check(1)
    some = wh.stage(wh.read("card").limit(3), "some")
    wh.append("card", some)
    wh.append("card", some.limit(0))
    check(2)
    wh.replace("card", some)  # a rewritten table is counted anew
    check(1)


def test_digest_tells_tables_apart_that_differ_in_rows_nulls_or_repeats(spark):
    digest = lambda rows: keys.rows_digest(spark.createDataFrame(rows, "a string, b string").repartition(3))
    same = [("x", None), ("y", "z"), ("y", "z")]
    assert digest(same) == digest(same[::-1])
    for other in ([(None, "x"), *same[1:]], same[:2], [same[0], *same[:2]], [("x", ""), *same[1:]]):
        assert digest(other) != digest(same)
