"""Stored cards that upstream has edited since, found without a changed card count.

Each set's cards are summed up in digests that don't depend on their order, once
as landed and once as stored. Only the cards of sets whose digests differ are
compared one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.operators.catalog import STALE_SETS_SQL, stale_sets
from manaflow.operators.loads import card_values
from manaflow.operators.normalize import one_record_per_id
from manaflow.operators.pages import latest_landings
from manaflow.schemas import CARD_RECORD
from manaflow.session import written

#: Stored columns that are compared with the landed record.
COMPARED = ["name", "collector_number", "oracle_id", "converted_cost", "image"]


def set_digests(cards: DataFrame) -> DataFrame:
    """For each ``code``, its number of cards and two sums of hashes over id and compared values."""
    def total(seed: int) -> F.Column:
        return F.sum(F.xxhash64(F.lit(seed), "id", *COMPARED).cast("decimal(38,0)"))
    return cards.groupBy("code").agg(F.struct(F.count(F.lit(1)), total(1), total(2)).alias("digest"))


def edited_sets(pages: DataFrame, catalog: DataFrame, stored_sets: DataFrame,
                stored_cards: DataFrame) -> DataFrame:
    """Sets of an unchanged card count whose landed cards differ from the stored ones.

    ``changed_cards`` counts stored cards with another name, collector number,
    oracle id, cost or image than the landed record, ``new_cards`` landed cards that the
    set lacks. Stored cards that no landed page lists are not counted, since their page may be missing.
    """
    stale = stale_sets(catalog, stored_cards, stored_sets).select("code")
    codes = written(catalog.filter("card_count > 0").select("code").distinct().join(stale, "code", "left_anti"),
                    "settled-sets")
    landed = latest_landings(pages).withColumnRenamed("set_code", "code").join(codes, "code", "left_semi").select(
        "code", F.explode("data").alias("record")).select("code", "record.*").filter("id IS NOT NULL")
    sets = stored_sets.select(F.col("id").alias("card_set_id"), F.col("shorthand").alias("code")).join(
        codes, "code", "left_semi")
    stored = stored_cards.join(sets, "card_set_id").select("code", F.col("source_id").alias("id"), *COMPARED)

    def compared(records: DataFrame) -> DataFrame:
        return records.select("code", "id", *(card_values()[c].alias(c) for c in COMPARED))

    differing = written(
        set_digests(compared(landed)).join(set_digests(stored).withColumnRenamed("digest", "other"), "code", "left")
        .filter("NOT digest <=> other").select("code"), "differing-sets")
    records = compared(one_record_per_id(landed.join(differing, "code", "left_semi"), within="code"))
    both = records.select("code", "id", F.struct(*COMPARED).alias("landed")).join(
        stored.select("code", "id", F.struct(*COMPARED).alias("stored")), ["code", "id"], "left")
    cards = both.groupBy("code", "id").agg(
        F.bool_or(F.col("stored").isNull()).alias("new"),
        F.bool_or(~F.col("landed").eqNullSafe(F.col("stored"))).alias("differs"))
    return cards.groupBy("code").agg(
        F.count_if(F.col("differs") & ~F.col("new")).alias("changed_cards"), F.count_if("new").alias("new_cards")).filter(
        "changed_cards > 0 OR new_cards > 0")


_RECORD_ORDER = ", ".join(f'"{f.name}" NULLS FIRST' for f in CARD_RECORD.fields)
EDITED_SETS_SQL = f"""
WITH settled AS (SELECT DISTINCT code FROM set_catalog WHERE card_count > 0
                 AND code NOT IN (SELECT code FROM ({STALE_SETS_SQL}))),
latest AS (SELECT * FROM card_pages QUALIFY row_number() OVER (
             PARTITION BY request_uri ORDER BY fetched_at DESC, set_code DESC) = 1),
records AS (SELECT set_code AS code, unnest(data, recursive := false) AS record FROM latest WHERE len(data) > 0),
landed AS (SELECT code, unnest(record) FROM records WHERE record.id IS NOT NULL AND code IN (SELECT code FROM settled)),
one AS (SELECT code, id, name, collector_number, oracle_id, cmc,
               CASE WHEN card_faces IS NULL THEN image_uris.normal END AS image
        FROM landed QUALIFY row_number() OVER (PARTITION BY code, id ORDER BY collector_number NULLS FIRST,
          image_uris.normal NULLS FIRST, flavor_text NULLS FIRST, {_RECORD_ORDER}) = 1),
stored AS (SELECT s.shorthand AS code, c.* FROM stored_cards c JOIN stored_sets s ON c.card_set_id = s.id),
cards AS (
  SELECT o.code, o.id, bool_or(c.source_id IS NULL) AS new,
         bool_or(c.name IS DISTINCT FROM o.name OR c.collector_number IS DISTINCT FROM o.collector_number
                 OR c.oracle_id IS DISTINCT FROM o.oracle_id OR c.converted_cost IS DISTINCT FROM o.cmc
                 OR c.image IS DISTINCT FROM o.image) AS differs
  FROM one o LEFT JOIN stored c ON c.code = o.code AND c.source_id = o.id GROUP BY o.code, o.id
)
SELECT code, count(*) FILTER (differs AND NOT new) AS changed_cards, count(*) FILTER (new) AS new_cards
FROM cards GROUP BY code HAVING changed_cards > 0 OR new_cards > 0
"""
