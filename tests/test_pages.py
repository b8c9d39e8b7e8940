import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from manaflow.functions.columns import name_based_uuid, parse_iso_date
from manaflow.operators import pages as PG
from manaflow.schemas import CARD_PAGE
from manaflow.sources import inputs

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def brute_force_order(pages):
    """Follow links from every head page by page, as the definition reads."""
    latest = {}
    for set_code, uri, nxt, _more, ts in pages:
        key = (set_code, uri)
        if key not in latest or ts > latest[key][1]:
            latest[key] = (nxt, ts)
    link = {k: v[0] for k, v in latest.items()}
    linked = {(s, n) for (s, _), n in link.items() if n is not None}
    best = {}
    for head in [k for k in link if k not in linked]:
        node, step, seen = head, 1, set()
        while node in link and node not in seen:
            seen.add(node)
            cand = (step, head[1])
            if node not in best or cand < best[node]:
                best[node] = cand
            nxt = link[node]
            node = (node[0], nxt) if nxt is not None else None
            step += 1
    return sorted((s, u, h, st) for (s, u), (st, h) in best.items())


def random_pages(seed):
    rnd = random.Random(seed)
    rows = []
    for s in ("a", "b", "c"):
        n = rnd.randint(1, 40)
        for i in range(n):
            nxt = f"p{i + 1}" if i + 1 < n else None
            roll = rnd.random()
            if roll < 0.1:
                nxt = f"p{rnd.randint(0, n + 3)}"  # merge, cycle, self-link or dangling link
            elif roll < 0.15:
                continue  # a page that never landed: a gap
            rows.append((s, f"p{i}", nxt, nxt is not None, T0 + dt.timedelta(seconds=i)))
            if rnd.random() < 0.05:  # a later landing with another link
                rows.append((s, f"p{i}", f"p{rnd.randint(0, n)}", True,
                             T0 + dt.timedelta(hours=1, seconds=i)))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_chain_order_equals_walking_every_chain(spark, seed):
    rows = random_pages(seed)
    df = spark.createDataFrame([r + (None,) for r in rows], CARD_PAGE)
    got = sorted(tuple(r) for r in PG.page_chain_order(df).collect())
    assert got == brute_force_order(rows)


def test_pages_only_on_a_cycle_get_no_row(spark):
    rows = [("s", "x", "y", True, T0), ("s", "y", "x", True, T0), ("s", "h", "k", True, T0),
            ("s", "k", "k", True, T0)]
    df = spark.createDataFrame([r + (None,) for r in rows], CARD_PAGE)
    got = sorted(tuple(r) for r in PG.page_chain_order(df).collect())
    assert got == [("s", "h", "h", 1), ("s", "k", "h", 2)]


def test_broken_chains_report_missing_and_null_links(spark):
    rows = [("s", "p1", "p2", True, T0), ("s", "p2", "p3", True, T0), ("s", "p4", None, True, T0),
            ("t", "p1", "p2", True, T0), ("s", "p1", "p2", True, T0 + dt.timedelta(hours=1))]
    df = spark.createDataFrame([r + (None,) for r in rows], CARD_PAGE)
    got = sorted(PG.broken_page_chains(df).collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted([("s", "p3"), ("s", None), ("t", "p2")],
                                                      key=str)


def test_name_based_uuid_equals_python_uuid5(spark):
    ns = str(uuid.uuid4())
    names = ["1", "42", "ünïcode", ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(name_based_uuid(ns, F.col("n"))).collect()]
    assert got == [str(uuid.uuid5(uuid.UUID(ns), n)) for n in names]


def test_iso_dates_parse_and_invalid_text_fails(spark):
    df = spark.createDataFrame([("2020-02-03",), (None,)], "d string")
    assert [r[0] for r in df.select(parse_iso_date("d")).collect()] == [dt.date(2020, 2, 3), None]
    bad = spark.createDataFrame([("03/02/2020",)], "d string")
    with pytest.raises(Exception):
        bad.select(parse_iso_date("d")).collect()


def test_chain_order_reads_no_card_records(spark, data_dir):
    pages = inputs.card_pages(spark, os.path.join(data_dir, "sf0.001"))
    links = PG.latest_links(pages, ("set_code", "request_uri"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "request_uri" in plan and "card_faces" not in plan
    tied = pages.unionByName(pages)
    assert links.count() == PG.latest_links(tied, ("set_code", "request_uri")).count()
    assert sorted(map(str, PG.latest_landings(tied).select("request_uri", F.size("data")).collect())) == sorted(
        map(str, PG.latest_landings(pages).select("request_uri", F.size("data")).collect()))
