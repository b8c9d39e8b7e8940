"""Reconciling stored sets with the upstream catalog.

These answer which sets are new upstream, which stored sets lack an icon or a
release date, and which sets must be fetched again because their stored card
count differs from the catalog's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.functions.columns import parse_iso_date

CATALOG_OUT_COLUMNS = [
    "id", "code", "name", "set_type", "search_uri", "icon_svg_uri", "released_at", "card_count",
]


def incomplete_sets(stored_sets: DataFrame) -> DataFrame:
    """Stored sets whose icon or release date is NULL (an empty icon does not count)."""
    return stored_sets.filter(F.col("icon").isNull() | F.col("release_date").isNull()).select(
        "id", "source_id")


INCOMPLETE_SETS_SQL = """
SELECT id, source_id FROM stored_sets WHERE icon IS NULL OR release_date IS NULL
"""


def set_backfill_candidates(catalog: DataFrame, stored_sets: DataFrame) -> DataFrame:
    """Catalog icon and release date of each stored set that lacks one of them."""
    incomplete = incomplete_sets(stored_sets).select(F.col("source_id").alias("id"))
    return (catalog.select("id", "icon_svg_uri", "released_at").distinct()
            .join(incomplete, "id", "left_semi"))


SET_BACKFILL_CANDIDATES_SQL = """
SELECT DISTINCT id, icon_svg_uri, released_at FROM set_catalog
WHERE id IN (SELECT source_id FROM stored_sets WHERE icon IS NULL OR release_date IS NULL)
"""


def _backfilled(stored_sets: DataFrame, catalog: DataFrame) -> DataFrame:
    cand = set_backfill_candidates(catalog, stored_sets).select(
        F.col("id").alias("_cid"), "icon_svg_uri",
        parse_iso_date("released_at", "release date").alias("_date"))
    joined = stored_sets.join(cand, stored_sets["source_id"] == cand["_cid"], "left")
    new_icon = F.coalesce("icon_svg_uri", "icon")
    new_date = F.coalesce("_date", "release_date")
    changed = F.col("_cid").isNotNull() & (
        ~new_icon.eqNullSafe(F.col("icon")) | ~new_date.eqNullSafe(F.col("release_date")))
    return joined.select(
        *[c for c in stored_sets.columns if c not in ("icon", "release_date")],
        new_icon.alias("icon"), new_date.alias("release_date"), changed.alias("_changed"))


def backfill_sets(stored_sets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored sets whose icon or release date the catalog fills in, with the new values.

    A catalog value replaces the stored one, but a NULL never does.
    """
    return _backfilled(stored_sets, catalog).filter("_changed").select(
        "id", "source_id", "icon", "release_date")


def backfilled_set_table(stored_sets: DataFrame, catalog: DataFrame) -> DataFrame:
    """The whole set table with the backfill applied; other sets are unchanged."""
    return _backfilled(stored_sets, catalog).select(*stored_sets.columns)


BACKFILL_SETS_SQL = """
WITH c AS (
  SELECT DISTINCT id, icon_svg_uri, released_at FROM set_catalog
  WHERE id IN (SELECT source_id FROM stored_sets WHERE icon IS NULL OR release_date IS NULL)
), u AS (
  SELECT s.id, s.source_id, coalesce(c.icon_svg_uri, s.icon) AS icon,
         coalesce(CAST(c.released_at AS DATE), s.release_date) AS release_date,
         s.icon AS old_icon, s.release_date AS old_date
  FROM stored_sets s JOIN c ON s.source_id = c.id
)
SELECT id, source_id, icon, release_date FROM u
WHERE icon IS DISTINCT FROM old_icon OR release_date IS DISTINCT FROM old_date
"""


def cards_per_set(stored_cards: DataFrame, stored_sets: DataFrame) -> DataFrame:
    """Stored cards per set code.

    Cards are counted per set id first, so a set holding a large share of all
    cards reaches the join as a single row.
    """
    return counts_by_code(stored_cards.groupBy("card_set_id").agg(F.count(F.lit(1)).alias("_n")), stored_sets)


def counts_by_code(per_set_id: DataFrame, stored_sets: DataFrame) -> DataFrame:
    """Counts ``_n`` per set id as counts per set code."""
    sets = stored_sets.select(F.col("id").alias("card_set_id"), "shorthand")
    return (per_set_id.join(sets, "card_set_id").groupBy("shorthand")
            .agg(F.sum("_n").cast("long").alias("db_count")))


CARDS_PER_SET_SQL = """
SELECT s.shorthand, count(*) AS db_count
FROM stored_cards c JOIN stored_sets s ON c.card_set_id = s.id GROUP BY s.shorthand
"""


def stale_sets(catalog: DataFrame, stored_cards: DataFrame, stored_sets: DataFrame) -> DataFrame:
    """Catalog sets with cards whose stored count differs or is missing.

    A set with no stored cards has no count and is stale; a NULL-safe
    comparison keeps it (a plain ``!=`` would give NULL and drop it).
    """
    return sets_off_count(catalog, cards_per_set(stored_cards, stored_sets))


def sets_off_count(catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """Stale sets by known ``counts`` of stored cards per set code."""
    joined = catalog.distinct().join(counts, catalog["code"] == counts["shorthand"], "left")
    return joined.filter(
        (F.col("card_count") > 0) & ~F.col("db_count").eqNullSafe(F.col("card_count"))
    ).select("code", "card_count", "search_uri", "db_count")


STALE_SETS_SQL = f"""
WITH n AS ({CARDS_PER_SET_SQL})
SELECT c.code, c.card_count, c.search_uri, n.db_count
FROM (SELECT DISTINCT * FROM set_catalog) c LEFT JOIN n ON c.code = n.shorthand
WHERE c.card_count > 0 AND n.db_count IS DISTINCT FROM c.card_count
"""


def new_catalog_sets(catalog: DataFrame, stored_sets: DataFrame) -> DataFrame:
    """Catalog sets whose id is no stored source id."""
    stored_ids = stored_sets.select(F.col("source_id").alias("id"))
    return catalog.select(*CATALOG_OUT_COLUMNS).distinct().join(stored_ids, "id", "left_anti")


NEW_CATALOG_SETS_SQL = """
SELECT DISTINCT id, code, name, set_type, search_uri, icon_svg_uri, released_at, card_count
FROM set_catalog WHERE id NOT IN (SELECT source_id FROM stored_sets)
"""


def set_sync_status(catalog: DataFrame, stored_sets: DataFrame,
                    stored_cards: DataFrame) -> DataFrame:
    """One line per catalog set: new, incomplete, stale, and its stored card count."""
    cat = catalog.select("id", "code", "card_count").distinct()
    stored = stored_sets.groupBy(F.col("source_id").alias("id")).agg(
        F.bool_or(F.col("icon").isNull() | F.col("release_date").isNull()).alias("_incomplete"))
    counts = cards_per_set(stored_cards, stored_sets).withColumnRenamed("shorthand", "code")
    stale = stale_sets(catalog, stored_cards, stored_sets).select("code").distinct().withColumn(
        "_stale", F.lit(True))
    out = cat.join(stored, "id", "left").join(counts, "code", "left").join(stale, "code", "left")
    return out.select(
        "id", "code", "card_count", "db_count",
        F.col("_incomplete").isNull().alias("is_new"),
        F.coalesce("_incomplete", F.lit(False)).alias("is_incomplete"),
        F.coalesce("_stale", F.lit(False)).alias("is_stale"),
    )


SET_SYNC_STATUS_SQL = f"""
WITH n AS ({CARDS_PER_SET_SQL}), st AS (SELECT DISTINCT code FROM ({STALE_SETS_SQL})),
c AS (SELECT DISTINCT id, code, card_count FROM set_catalog)
SELECT c.id, c.code, c.card_count, n.db_count,
       c.id NOT IN (SELECT source_id FROM stored_sets) AS is_new,
       c.id IN (SELECT source_id FROM stored_sets WHERE icon IS NULL OR release_date IS NULL)
         AS is_incomplete,
       c.code IN (SELECT code FROM st) AS is_stale
FROM c LEFT JOIN n ON c.code = n.shorthand
"""


def unresolved_card_sets(records: DataFrame, stored_sets: DataFrame) -> DataFrame:
    """Distinct (card id, set code) of records whose set code no stored set has."""
    codes = (stored_sets.select(F.col("shorthand").alias("set")).distinct())
    return records.select("id", "set").join(codes, "set", "left_anti").distinct().select(
        "id", "set")


UNRESOLVED_CARD_SETS_SQL = """
SELECT DISTINCT id, "set" FROM card_feed f
WHERE NOT EXISTS (SELECT 1 FROM stored_sets s WHERE s.shorthand = f."set")
"""
