"""Warehouse consistency checks and diff reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.operators import normalize as N
from manaflow.operators.keys import least_id_by, unmatched_rows


def _dangling(child: DataFrame, fk: str, parent: DataFrame, link: str) -> DataFrame:
    # Count child rows per key value first: a hot key reaches the join once.
    values = (child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("value"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(F.col("id").alias("value")).distinct()
    return values.join(parents, "value", "left_anti").select(
        F.lit(link).alias("link"), F.col("value").cast("long").alias("value"), "n_rows")


def dangling_keys(stored_sets: DataFrame, stored_set_types: DataFrame, stored_cards: DataFrame,
                  stored_faces: DataFrame, stored_parts: DataFrame) -> DataFrame:
    """Foreign-key values with no parent row, per link, with the number of child rows."""
    checks = [
        _dangling(stored_sets, "set_type_id", stored_set_types, "card_set.set_type_id"),
        _dangling(stored_cards, "card_set_id", stored_sets, "card.card_set_id"),
        _dangling(stored_faces, "card_id", stored_cards, "card_face.card_id"),
        _dangling(stored_parts, "card_id", stored_cards, "card_part.card_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


DANGLING_KEYS_SQL = """
SELECT 'card_set.set_type_id' AS link, set_type_id AS value, count(*) AS n_rows FROM stored_sets
WHERE set_type_id IS NOT NULL AND set_type_id NOT IN (SELECT id FROM stored_set_types) GROUP BY 2
UNION ALL
SELECT 'card.card_set_id', card_set_id, count(*) FROM stored_cards
WHERE card_set_id IS NOT NULL AND card_set_id NOT IN (SELECT id FROM stored_sets) GROUP BY 2
UNION ALL
SELECT 'card_face.card_id', card_id, count(*) FROM stored_faces
WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM stored_cards) GROUP BY 2
UNION ALL
SELECT 'card_part.card_id', card_id, count(*) FROM stored_parts
WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM stored_cards) GROUP BY 2
"""


def _repeated_source_ids(table: DataFrame, kind: str) -> DataFrame:
    return (table.groupBy("source_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("min_id"),
                 F.max("id").alias("max_id"))
            .filter(F.col("n_rows") >= 2)
            .select(F.lit(kind).alias("kind"), "source_id", "n_rows", "min_id", "max_id"))


def duplicate_source_ids(stored_cards: DataFrame, stored_sets: DataFrame) -> DataFrame:
    """Upstream ids stored in more than one row, for cards and for sets."""
    return _repeated_source_ids(stored_cards, "card").unionByName(
        _repeated_source_ids(stored_sets, "set"))


DUPLICATE_SOURCE_IDS_SQL = """
SELECT 'card' AS kind, source_id, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM stored_cards GROUP BY source_id HAVING count(*) >= 2
UNION ALL
SELECT 'set', source_id, count(*), min(id), max(id)
FROM stored_sets GROUP BY source_id HAVING count(*) >= 2
"""


def stored_parts_by_source_id(stored_parts: DataFrame, stored_cards: DataFrame) -> DataFrame:
    """Stored links restated with the card's source id instead of its surrogate id."""
    cards = stored_cards.select(F.col("id").alias("_cid"), F.col("source_id"))
    return stored_parts.join(cards, stored_parts["card_id"] == cards["_cid"]).select(
        F.col("source_id").alias("card_id"), "object", "component", "related_card")


STORED_PARTS_BY_SOURCE_ID_SQL = """
SELECT c.source_id AS card_id, p.object, p.component, p.related_card
FROM stored_parts p JOIN stored_cards c ON p.card_id = c.id
"""


def unmatched_part_rows(records: DataFrame, stored_parts: DataFrame,
                        stored_cards: DataFrame) -> DataFrame:
    """Links found exactly once across the feed's links and the stored links."""
    return unmatched_rows(N.card_parts(records),
                          stored_parts_by_source_id(stored_parts, stored_cards))


UNMATCHED_PART_ROWS_SQL = f"""
SELECT card_id, object, component, related_card FROM (
  SELECT * FROM ({N.CARD_PARTS_SQL}) UNION ALL SELECT * FROM ({STORED_PARTS_BY_SOURCE_ID_SQL})
) GROUP BY ALL HAVING count(*) = 1
"""


def incomplete_card_faces(records: DataFrame, stored_cards: DataFrame,
                          stored_faces: DataFrame) -> DataFrame:
    """Stored cards with some, but fewer, stored faces than the feed gives them."""
    feed = (N.card_faces(N.one_record_per_id(records)).groupBy(F.col("id").alias("source_id"))
            .agg(F.count(F.lit(1)).alias("feed_faces")))
    stored = stored_faces.groupBy(F.col("card_id")).agg(F.count(F.lit(1)).alias("stored_faces"))
    cards = stored_cards.select(F.col("id").alias("card_id"), "source_id")
    return (cards.join(feed, "source_id").join(stored, "card_id")
            .filter((F.col("stored_faces") > 0) & (F.col("stored_faces") < F.col("feed_faces")))
            .select("card_id", "source_id", "stored_faces", "feed_faces"))


def resolve_type_line_keys(records: DataFrame, stored_cards: DataFrame,
                           stored_card_types: DataFrame) -> DataFrame:
    """Each type token with the stored card id and type id, NULL where none is stored."""
    tokens = N.card_type_tokens(records).withColumnRenamed("id", "source_id")
    card_ids = least_id_by([stored_cards], "source_id", id_alias="card_id")
    type_ids = (
        least_id_by([stored_card_types], "name", key_alias="type_name", id_alias="type_id"))
    return (tokens.join(card_ids, "source_id", "left").join(type_ids, "type_name", "left")
            .select("source_id", "type_name", "order", "card_id", "type_id"))


RESOLVE_TYPE_LINE_KEYS_SQL = f"""
WITH t AS ({N.CARD_TYPE_TOKENS_SQL}),
c AS (SELECT source_id, min(id) AS card_id FROM stored_cards GROUP BY source_id),
k AS (SELECT name, min(id) AS type_id FROM stored_card_types GROUP BY name)
SELECT t.id AS source_id, t.type_name, t."order", c.card_id, k.type_id
FROM t LEFT JOIN c ON t.id = c.source_id LEFT JOIN k ON t.type_name = k.name
"""


INCOMPLETE_CARD_FACES_SQL = f"""
WITH one AS (
  SELECT * FROM card_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    collector_number NULLS FIRST, image_uris.normal NULLS FIRST, flavor_text NULLS FIRST,
    {N.ONE_PER_ID_TIE_BREAK}) = 1
),
ff AS (SELECT id AS source_id, count(*) AS feed_faces
       FROM ({N.CARD_FACES_SQL.replace("FROM card_feed", "FROM one")}) GROUP BY 1),
sf AS (SELECT card_id, count(*) AS stored_faces FROM stored_faces GROUP BY 1)
SELECT c.id AS card_id, c.source_id, sf.stored_faces, ff.feed_faces
FROM stored_cards c JOIN ff ON ff.source_id = c.source_id JOIN sf ON sf.card_id = c.id
WHERE sf.stored_faces > 0 AND sf.stored_faces < ff.feed_faces
"""


def type_line_drift(records: DataFrame, stored_cards: DataFrame, stored_type_lines: DataFrame,
                    stored_card_types: DataFrame) -> DataFrame:
    """Per stored card, how far its stored type line is from the tokens the feed gives it.

    ``missing`` counts feed tokens without a stored row of the same position and name,
    ``stale`` stored rows (repeats counted) without such a token. A card the feed lacks
    has NULL there and in ``feed_tokens``. Both sides are counted per card, position and
    name before they meet, so a line stored many times over reaches no task whole.
    """
    feed = N.one_record_per_id(records).select(
        F.col("id").alias("_id"), F.coalesce(N.type_tokens(), F.array().cast("array<string>")).alias("_tokens"))
    cards = stored_cards.select(F.col("id").alias("card_id"), "source_id")
    listed = cards.join(feed, cards["source_id"] == feed["_id"], "left").select(
        "card_id", "source_id", F.col("_id").isNotNull().alias("listed"), F.posexplode_outer("_tokens").alias("pos", "name"))
    expected = listed.select(
        "card_id", (F.col("pos") + 1).alias("order"), "name", "source_id", "listed", F.lit(True).alias("is_card"),
        F.col("pos").isNotNull().cast("long").alias("fed"), F.lit(0).cast("long").alias("stored"))
    names = stored_card_types.select(F.col("id").alias("type_id"), "name")
    lines = stored_type_lines.join(names, "type_id", "left").select(
        "card_id", "order", "name", F.lit(1).cast("long").alias("stored"))
    places = expected.unionByName(lines, allowMissingColumns=True).groupBy("card_id", "order", "name").agg(
        F.max("source_id").alias("source_id"), F.max("listed").alias("listed"), F.max("is_card").alias("is_card"),
        F.coalesce(F.sum("fed"), F.lit(0)).alias("fed"), F.sum("stored").alias("stored"))
    counted = places.groupBy("card_id").agg(
        F.max("source_id").alias("source_id"), F.max("listed").alias("listed"), F.max("is_card").alias("is_card"),
        F.sum("stored").alias("stored_rows"), F.sum("fed").alias("feed_tokens"),
        F.sum(F.when(F.col("stored") == 0, F.col("fed")).otherwise(0)).alias("missing"),
        F.sum(F.when(F.col("fed") == 0, F.col("stored")).otherwise(0)).alias("stale"))
    return counted.filter("is_card").select(
        "card_id", "source_id", "stored_rows",
        *[F.when(F.col("listed"), F.col(c)).alias(c) for c in ("feed_tokens", "missing", "stale")])


TYPE_LINE_DRIFT_SQL = f"""
WITH one AS (
  SELECT * FROM card_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    collector_number NULLS FIRST, image_uris.normal NULLS FIRST, flavor_text NULLS FIRST,
    {N.ONE_PER_ID_TIE_BREAK}) = 1
),
t AS ({N.CARD_TYPE_TOKENS_SQL.replace("FROM card_feed", "FROM one")}),
s AS (SELECT l.card_id, l."order", k.name FROM stored_type_lines l LEFT JOIN stored_card_types k ON k.id = l.type_id),
stored AS (
  SELECT c.id, count(*) AS n, count(*) FILTER (WHERE t.id IS NULL) AS stale
  FROM stored_cards c JOIN s ON s.card_id = c.id
  LEFT JOIN t ON t.id = c.source_id AND t."order" = s."order" AND t.type_name = s.name GROUP BY 1
),
fed AS (
  SELECT c.id, count(*) AS n, count(*) FILTER (WHERE d.card_id IS NULL) AS missing
  FROM stored_cards c JOIN t ON t.id = c.source_id
  LEFT JOIN (SELECT DISTINCT * FROM s) d ON d.card_id = c.id AND d."order" = t."order" AND d.name = t.type_name
  GROUP BY 1
)
SELECT c.id AS card_id, c.source_id, coalesce(stored.n, 0) AS stored_rows,
       CASE WHEN one.id IS NOT NULL THEN coalesce(fed.n, 0) END AS feed_tokens,
       CASE WHEN one.id IS NOT NULL THEN coalesce(fed.missing, 0) END AS missing,
       CASE WHEN one.id IS NOT NULL THEN coalesce(stored.stale, 0) END AS stale
FROM stored_cards c LEFT JOIN one ON one.id = c.source_id
LEFT JOIN stored ON stored.id = c.id LEFT JOIN fed ON fed.id = c.id
"""


def card_type_usage(records: DataFrame, stored_card_types: DataFrame) -> DataFrame:
    """Per stored type token: how many feed tokens and distinct cards use it (0 included).

    Tokens are counted per (token, card) first, so a token found on most
    cards is spread over many tasks before it is counted per token.
    """
    per_card = (N.card_type_tokens(records).groupBy("type_name", "id")
                .agg(F.count(F.lit(1)).alias("_n")))
    per_token = per_card.groupBy(F.col("type_name").alias("name")).agg(
        F.sum("_n").cast("long").alias("n_tokens"), F.count(F.lit(1)).alias("n_cards"))
    return stored_card_types.select("id", "name").join(per_token, "name", "left").select(
        "id", "name", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        F.coalesce("n_cards", F.lit(0)).alias("n_cards"))


CARD_TYPE_USAGE_SQL = f"""
WITH t AS ({N.CARD_TYPE_TOKENS_SQL}),
u AS (SELECT type_name, count(*) AS n_tokens, count(DISTINCT id) AS n_cards FROM t GROUP BY 1)
SELECT k.id, k.name, coalesce(u.n_tokens, 0) AS n_tokens, coalesce(u.n_cards, 0) AS n_cards
FROM stored_card_types k LEFT JOIN u ON u.type_name = k.name
"""
