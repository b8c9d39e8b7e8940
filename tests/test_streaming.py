import json
import datetime as dt

import pytest
from manaflow.schemas import CARD_PAGE, WAREHOUSE
from manaflow.sources.warehouse import Warehouse
from manaflow.streaming import page_stream as PS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _warehouse(spark, root):
    wh = Warehouse(spark, root)
    wh.create("account", spark.createDataFrame([(7, "x", "alice", T0), (8, "y", "Bob", T0)],
                                               WAREHOUSE["account"]))
    wh.create("card", spark.createDataFrame([(10, "c1", 1), (11, "c2", 1)],
                                            "id long, source_id string, card_set_id long"))
    wh.create("card_set", spark.createDataFrame([(1, "s-1", "aaa")],
                                                "id long, source_id string, shorthand string"))
    wh.create("collection", spark.createDataFrame([(7, 10, 5)],
                                                  "user_id long, card_id long, quantity long"))
    return wh


def _balances(df):
    return sorted(tuple(r) for r in df.select("user_id", "card_id", "quantity").collect())


def test_page_stream_keeps_latest_landing(spark, work):
    from manaflow.schemas import CARD_RECORD
    rec = lambda i, name: {f.name: None for f in CARD_RECORD.fields} | {
        "id": i, "name": name, "layout": "normal"}
    rows = [("s", "u1", "u2", True, T0, [rec("a", "old"), rec("b", "old")]),
            ("s", "u2", None, False, T0, [rec("c", "x")]),
            ("s", "u1", "u2", True, T0 + dt.timedelta(hours=1), [rec("a", "new")]),
            ("s", "u3", None, False, T0, None)]
    landing, ck = f"{work}/landing", f"{work}/ck"
    wh = Warehouse(spark, f"{work}/wh")
    for chunk in (rows[:2], rows[2:]):
        spark.createDataFrame(chunk, CARD_PAGE).write.mode("append").parquet(landing)
        got = PS.run_page_stream(spark, landing, wh, ck)
    # A new checkpoint reads every landing again, which now tie with themselves.
    for got in (got, PS.run_page_stream(spark, landing, wh, f"{work}/another-ck")):
        assert sorted((r["request_uri"], r["position"], r["id"], r["name"]) for r in got.collect()) == [
            ("u1", 1, "a", "new"), ("u2", 1, "c", "x")]
