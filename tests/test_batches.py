"""Collection batches add up, half-written rewrites stay unseen, and payloads are read strictly."""

import datetime as dt

import pytest
from manaflow.plans import warehouse_load as WL
from manaflow.schemas import WAREHOUSE
from manaflow.sources.warehouse import Warehouse

NOW = dt.datetime(2024, 5, 1)


def _warehouse(spark, root):
    wh = Warehouse(spark, root)
    wh.append("account", spark.createDataFrame([(1, "reader")], "id long, username string"))
    wh.append("card_set", spark.createDataFrame([(1, "abc")], "id long, shorthand string"))
    wh.append("card", spark.createDataFrame([(7, "c-1", 1)], "id long, source_id string, card_set_id long"))
    wh.append("collection", spark.createDataFrame([(1, 7, 5)], WAREHOUSE["collection"]))
    return wh


def test_an_unfinished_rewrite_is_not_read(spark, work):
    Warehouse(spark, work).append("rarity", spark.createDataFrame([(i, str(i)) for i in range(10)], "id long, name string"))
    # Made-up remains of a rewrite that was stopped: some rows, but no marker of success.
    part = spark.createDataFrame([(1, "1")], WAREHOUSE["rarity"])
    part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{work}/rarity/gen=1/seg=x")
    assert Warehouse(spark, work).read("rarity").count() == 10


def test_only_the_named_game_is_stamped(spark, work):
    wh = Warehouse(spark, work)
    wh.append("game", spark.createDataFrame([("one", NOW), ("two", NOW)], WAREHOUSE["game"]))
    WL.stamp_last_updated(wh, dt.datetime(2024, 6, 1), "two")
    assert {r.name: r.last_updated.month for r in wh.read("game").collect()} == {"one": 5, "two": 6}
