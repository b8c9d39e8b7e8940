"""Landed result pages of the card search: latest landings, chains and records.

A set's pages chain from its search URI through next-page links. A page may
land more than once; its latest landing is the one that counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.operators.catalog import stale_sets
from manaflow.session import checkpoint_root

PAGE_COLUMNS = ["set_code", "request_uri", "next_page", "has_more", "fetched_at", "data"]


def _latest(pages: DataFrame, key: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    """The other small columns of each page's latest landing as ``m``, with how many landings are equal in them."""
    small = [c for c in ("fetched_at", "set_code", "next_page", "has_more") if c not in key]
    counted = pages.groupBy(*key, *small).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*key).agg(F.max(F.struct(*small, "_n")).alias("m")), small


def latest_links(pages: DataFrame, key: tuple[str, ...] = ("request_uri",)) -> DataFrame:
    """Each page's latest landing without its card records, which are not read."""
    best, small = _latest(pages, key)
    return best.select(*key, *(f"m.{c}" for c in small))


def latest_landings(pages: DataFrame, key: tuple[str, ...] = ("request_uri",)) -> DataFrame:
    """One row per page ``key``: its landing with the greatest ``fetched_at``.

    The winner is picked on the small columns alone (set code, next page and
    the more-results flag break timestamp ties, greater first), then the landings
    are joined to it. Card arrays are hashed and aggregated only where equal
    landings tie for a page; the one with the greatest hash is kept.
    """
    best, small = _latest(pages, key)
    best = best.select(*[F.col(k).alias(f"_w_{k}") for k in key],
                       *[F.col(f"m.{c}").alias(f"_w_{c}") for c in small], F.col("m._n").alias("_n"))
    same = [F.col(c).eqNullSafe(F.col(f"_w_{c}")) for c in (*key, *small)]
    once = pages.join(best.filter("_n = 1"), same, "left_semi")
    tied = pages.join(best.filter("_n > 1"), same, "left_semi").groupBy(*key).agg(
        F.max_by(F.struct(*PAGE_COLUMNS), F.xxhash64("data")).alias("page")).select("page.*")
    return once.select(*PAGE_COLUMNS).unionByName(tied)


def page_records(landings: DataFrame) -> DataFrame:
    """One row per card record of each page, with its 1-based position."""
    return landings.select("set_code", "request_uri",
                           F.posexplode("data").alias("pos", "record")).select(
        "set_code", "request_uri", (F.col("pos") + 1).cast("int").alias("position"), "record")


def chosen_pages(pages: DataFrame, set_codes: DataFrame) -> DataFrame:
    """Pages of the given set codes (a one-column ``code`` frame), latest landings only."""
    codes = set_codes.select(F.col("code").alias("set_code")).distinct()
    return latest_landings(pages.join(codes, "set_code", "left_semi"))


def scan_card_pages(pages: DataFrame, catalog: DataFrame, stored_sets: DataFrame,
                    stored_cards: DataFrame) -> DataFrame:
    """Card records of the latest landed pages of the sets that must be fetched again."""
    stale = stale_sets(catalog, stored_cards, stored_sets)
    return page_records(chosen_pages(pages, stale)).select(
        "set_code", "request_uri", "position",
        F.col("record.id").alias("id"), F.col("record.name").alias("name"),
        F.col("record.layout").alias("layout"))


def broken_page_chains(pages: DataFrame) -> DataFrame:
    """(set, missing URI) where a page has more results but its next page never landed.

    A page that says it has more but names no next page is reported with a
    NULL URI. Landing a page twice is not a gap.
    """
    landed = pages.select("set_code", F.col("request_uri").alias("next_page")).distinct()
    broken = pages.filter(F.col("has_more")).select("set_code", "next_page").join(
        landed, ["set_code", "next_page"], "left_anti")
    return broken.select("set_code", F.col("next_page").alias("missing_uri")).distinct()


def _pin(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def page_chain_order(pages: DataFrame) -> DataFrame:
    """Each page's chain head and step, following next-page links from every head.

    Heads are pages that no page of the same set links to. Links are followed
    by pointer jumping: jump tables for 1, 2, 4, ... links are built by
    self-joins, and every head's chain is spelled out by adding the jumps from
    the longest down. That takes a number of joins logarithmic in the longest
    chain instead of one join per page, and keeps each round to at most one
    row per page: where chains merge, only the entry with the least step (then
    least head) goes on. Pages only on a cycle are reached from no head.
    """
    nodes = latest_links(pages, ("set_code", "request_uri")).select(
        "set_code", F.col("request_uri").alias("node"), F.col("next_page").alias("link"))
    landed = nodes.select("set_code", F.col("node").alias("link"))
    succ = nodes.join(landed, ["set_code", "link"], "left_semi").select(
        "set_code", "node", F.col("link").alias("to"))
    heads = nodes.join(nodes.select("set_code", F.col("link").alias("node")).distinct(),
                       ["set_code", "node"], "left_anti")
    longest = nodes.groupBy("set_code").count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(longest))) if longest > 1 else 1

    jumps = [_pin(succ)]
    for _ in range(1, rounds):
        j = jumps[-1]
        nxt = j.alias("a").join(j.alias("b"), (F.col("a.set_code") == F.col("b.set_code"))
                                & (F.col("a.to") == F.col("b.node"))).select(
            F.col("a.set_code").alias("set_code"), F.col("a.node").alias("node"),
            F.col("b.to").alias("to"))
        jumps.append(_pin(nxt))

    reached = heads.select("set_code", "node", F.col("node").alias("head"),
                           F.lit(0).cast("long").alias("dist"))
    for k in range(rounds - 1, -1, -1):
        j = jumps[k]
        moved = reached.join(j, ["set_code", "node"]).select(
            "set_code", F.col("to").alias("node"), "head",
            (F.col("dist") + F.lit(1 << k)).alias("dist"))
        reached = _pin(reached.unionByName(moved).groupBy("set_code", "node").agg(
            F.min(F.struct("dist", "head")).alias("b")).select(
            "set_code", "node", F.col("b.head").alias("head"), F.col("b.dist").alias("dist")))
    return reached.select("set_code", F.col("node").alias("request_uri"),
                          F.col("head").alias("head_uri"),
                          (F.col("dist") + 1).cast("int").alias("step"))


def stale_set_card_diff(pages: DataFrame, catalog: DataFrame, stored_sets: DataFrame,
                        stored_cards: DataFrame) -> DataFrame:
    """For stale sets with landed pages: card ids new upstream and stored ids gone upstream."""
    stale = stale_sets(catalog, stored_cards, stored_sets).select("code").distinct()
    with_pages = stale.join(pages.select(F.col("set_code").alias("code")).distinct(), "code",
                            "left_semi")
    upstream = (page_records(chosen_pages(pages, with_pages))
                .select(F.col("set_code").alias("code"), F.col("record.id").alias("card_id"))
                .distinct().withColumn("_up", F.lit(True)))
    sets = stored_sets.select(F.col("id").alias("card_set_id"), F.col("shorthand").alias("code"))
    stored = (stored_cards.select("card_set_id", F.col("source_id").alias("card_id"))
              .join(sets, "card_set_id").join(with_pages, "code", "left_semi")
              .select("code", "card_id").distinct().withColumn("_st", F.lit(True)))
    both = upstream.join(stored, ["code", "card_id"], "full")
    return both.filter(F.col("_up").isNull() | F.col("_st").isNull()).select(
        "code", "card_id", F.when(F.col("_up"), F.lit("new")).otherwise(F.lit("missing"))
        .alias("status"))


def set_card_count_drift(catalog: DataFrame, stored_sets: DataFrame, stored_cards: DataFrame,
                         pages: DataFrame) -> DataFrame:
    """Per catalog set: its count, the stored count and the landed page count.

    ``page_cards`` counts distinct card ids over the latest landings of the
    set's pages (NULL when none landed) and ``has_gap`` tells whether one of
    its chains misses a page, which separates sets whose landed pages are
    incomplete from sets whose pages are complete but whose cards are not
    stored yet.
    """
    from manaflow.operators.catalog import cards_per_set
    cat = catalog.select("id", "code", "card_count").distinct()
    counts = cards_per_set(stored_cards, stored_sets).withColumnRenamed("shorthand", "code")
    landed = (page_records(latest_landings(pages))
              .select(F.col("set_code").alias("code"), F.col("record.id").alias("card_id"))
              .groupBy("code").agg(F.count_distinct("card_id").alias("page_cards")))
    gaps = broken_page_chains(pages).select(F.col("set_code").alias("code")).distinct() \
        .withColumn("_gap", F.lit(True))
    return (cat.join(counts, "code", "left").join(landed, "code", "left")
            .join(gaps, "code", "left")
            .select("id", "code", "card_count", "db_count", "page_cards",
                    F.coalesce("_gap", F.lit(False)).alias("has_gap")))
