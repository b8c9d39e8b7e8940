"""Flattening nested card records into the relations the warehouse stores.

Every operator is a pure function from DataFrames to a DataFrame. Nested
lists are opened with generators (``posexplode``) that keep the parent's
columns, so no child ever has to be joined back to its card.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.functions.columns import blank_to_null, parse_iso_date, split_tokens
from manaflow.schemas import BULK_CARD, CARD_COLUMNS, CARD_RECORD
from manaflow.session import written

CARD_ROW_COLUMNS = [
    "name", "mana_cost", "oracle_text", "flavor_text", "artist", "collector_number",
    "power", "toughness", "set", "id", "cmc", "oracle_id", "rarity", "layout", "loyalty",
]

FACE_COLUMNS = [
    "id", "object", "name", "mana_cost", "oracle_text", "cmc", "flavor_text", "loyalty",
    "oracle_id", "power", "toughness", "image", "face_pos",
]


def conform_cards(records: DataFrame) -> DataFrame:
    """Exactly the nineteen card columns, in fixed order; absent ones become typed NULLs."""
    present = set(records.columns)
    return records.select(*[
        F.col(c) if c in present else F.lit(None).cast(CARD_RECORD[c].dataType).alias(c)
        for c in CARD_COLUMNS
    ])


def card_rows(records: DataFrame) -> DataFrame:
    """One flat row per record; ``normal`` is the root image of cards without faces.

    Faced cards get NULL even when a root image exists; an empty face list still
    counts as faces.
    """
    return records.select(
        *CARD_ROW_COLUMNS,
        F.when(F.col("card_faces").isNull(), F.col("image_uris.normal")).alias("normal"),
    )


CARD_ROWS_SQL = """
SELECT name, mana_cost, oracle_text, flavor_text, artist, collector_number, power, toughness,
       "set", id, cmc, oracle_id, rarity, layout, loyalty,
       CASE WHEN card_faces IS NULL THEN image_uris.normal END AS normal
FROM card_feed
"""


def _face_rows(records: DataFrame) -> DataFrame:
    """One row per face with the shared cleaning rules and a branch flag."""
    faced = records.filter(F.size("card_faces") > 0).select(
        "id", "oracle_id", "image_uris", F.posexplode("card_faces").alias("pos", "f"))
    return faced.select(
        "id",
        F.col("f.object").alias("object"),
        F.col("f.name").alias("name"),
        blank_to_null("f.mana_cost").alias("mana_cost"),
        blank_to_null("f.oracle_text").alias("oracle_text"),
        F.col("f.cmc").alias("cmc"),
        F.col("f.flavor_text").alias("flavor_text"),
        F.col("f.loyalty").alias("loyalty"),
        F.coalesce("oracle_id", "f.oracle_id").alias("oracle_id"),
        F.col("f.power").alias("power"),
        F.col("f.toughness").alias("toughness"),
        F.coalesce("image_uris.normal", "f.image_uris.normal").alias("image"),
        (F.col("pos") + 1).cast("int").alias("face_pos"),
        F.col("image_uris").isNull().alias("own_image"),
    )


def _collapse_identical(faces: DataFrame) -> DataFrame:
    """Faces equal in every column but position are kept once, at the least position."""
    cols = [c for c in FACE_COLUMNS if c != "face_pos"]
    return faces.groupBy(*cols).agg(F.min("face_pos").alias("face_pos")).select(*FACE_COLUMNS)


def faces_own_image(records: DataFrame) -> DataFrame:
    """Faces of multi-faced cards without a root image; identical faces collapse."""
    faces = _face_rows(records).filter(F.col("own_image"))
    return _collapse_identical(faces)


def faces_shared_image(records: DataFrame) -> DataFrame:
    """Faces of multi-faced cards with a root image, repeating it; nothing collapses."""
    return _face_rows(records).filter(~F.col("own_image")).select(*FACE_COLUMNS)


def card_faces(records: DataFrame) -> DataFrame:
    """All face rows: the own-image branch collapsed, the shared-image branch as is."""
    return faces_own_image(records).unionByName(faces_shared_image(records))


_FACES_SQL = """
WITH f AS (
  SELECT c.id, c.oracle_id AS root_oracle, c.image_uris AS root_img,
         unnest(c.card_faces) AS face, generate_subscripts(c.card_faces, 1) AS face_pos
  FROM card_feed c WHERE len(c.card_faces) > 0
), r AS (
  SELECT id, face.object AS object, face.name AS name, nullif(face.mana_cost, '') AS mana_cost,
         nullif(face.oracle_text, '') AS oracle_text, face.cmc AS cmc,
         face.flavor_text AS flavor_text, face.loyalty AS loyalty,
         coalesce(root_oracle, face.oracle_id) AS oracle_id, face.power AS power,
         face.toughness AS toughness, coalesce(root_img.normal, face.image_uris.normal) AS image,
         CAST(face_pos AS INTEGER) AS face_pos, root_img IS NULL AS own
  FROM f
)
"""
_OWN_SQL = """
SELECT id, object, name, mana_cost, oracle_text, cmc, flavor_text, loyalty, oracle_id, power,
       toughness, image, min(face_pos) AS face_pos
FROM r WHERE own
GROUP BY id, object, name, mana_cost, oracle_text, cmc, flavor_text, loyalty, oracle_id, power,
         toughness, image
"""
_SHARED_SQL = """
SELECT id, object, name, mana_cost, oracle_text, cmc, flavor_text, loyalty, oracle_id, power,
       toughness, image, face_pos
FROM r WHERE NOT own
"""
FACES_OWN_IMAGE_SQL = _FACES_SQL + _OWN_SQL
FACES_SHARED_IMAGE_SQL = _FACES_SQL + _SHARED_SQL
CARD_FACES_SQL = _FACES_SQL + _OWN_SQL + " UNION ALL " + _SHARED_SQL


def card_parts(records: DataFrame) -> DataFrame:
    """One row per related-part entry, repeats and self-links kept."""
    return records.select(F.col("id").alias("card_id"), F.explode("all_parts").alias("p")).select(
        "card_id",
        F.col("p.object").alias("object"),
        F.col("p.component").alias("component"),
        F.col("p.id").alias("related_card"),
    )


CARD_PARTS_SQL = """
SELECT card_id, p.object AS object, p.component AS component, p.id AS related_card
FROM (SELECT id AS card_id, unnest(all_parts) AS p FROM card_feed WHERE len(all_parts) > 0)
"""


def _root_tokens() -> F.Column:
    return split_tokens("type_line")


def _face_tokens() -> F.Column:
    lines = F.filter("card_faces", lambda f: f.isNotNull() & f["type_line"].isNotNull())
    return F.flatten(F.transform(lines, lambda f: split_tokens(f["type_line"])))


def _explode_tokens(records: DataFrame, tokens: F.Column) -> DataFrame:
    return records.select("id", F.posexplode(tokens).alias("pos", "type_name")).select(
        "id", "type_name", (F.col("pos") + 1).cast("int").alias("order"))


def type_tokens_root(records: DataFrame) -> DataFrame:
    """The root type line split on single spaces, with 1-based positions."""
    return _explode_tokens(records.filter(F.col("type_line").isNotNull()), _root_tokens())


def type_tokens_faces(records: DataFrame) -> DataFrame:
    """For cards without a root type line: face lines in face order, one position run."""
    return _explode_tokens(records.filter(F.col("type_line").isNull()), _face_tokens())


def type_tokens() -> F.Column:
    """A record's type tokens in order: those of the root line, else of the faces."""
    return F.when(F.col("type_line").isNotNull(), _root_tokens()).otherwise(_face_tokens())


def card_type_tokens(records: DataFrame) -> DataFrame:
    """The card-to-token bridge: root tokens, else face tokens, in one pass."""
    return _explode_tokens(records, type_tokens())


TYPE_TOKENS_ROOT_SQL = """
SELECT id, unnest(string_split(type_line, ' ')) AS type_name,
       CAST(generate_subscripts(string_split(type_line, ' '), 1) AS INTEGER) AS "order"
FROM card_feed WHERE type_line IS NOT NULL
"""
TYPE_TOKENS_FACES_SQL = """
WITH t AS (
  SELECT id, flatten(list_transform(
           list_filter(card_faces, lambda f: f IS NOT NULL AND f.type_line IS NOT NULL),
           lambda f: string_split(f.type_line, ' '))) AS toks
  FROM card_feed WHERE type_line IS NULL AND card_faces IS NOT NULL
)
SELECT id, unnest(toks) AS type_name, CAST(generate_subscripts(toks, 1) AS INTEGER) AS "order"
FROM t WHERE len(toks) > 0
"""
CARD_TYPE_TOKENS_SQL = (
    f"SELECT * FROM ({TYPE_TOKENS_ROOT_SQL}) UNION ALL SELECT * FROM ({TYPE_TOKENS_FACES_SQL})"
)


def type_vocabulary(records: DataFrame) -> DataFrame:
    """Distinct root tokens and distinct face tokens, each tagged with its origin."""
    root = type_tokens_root(records).select(F.col("type_name").alias("name")).distinct()
    face = type_tokens_faces(records).select(F.col("type_name").alias("name")).distinct()
    return (root.withColumn("origin", F.lit("root"))
            .unionByName(face.withColumn("origin", F.lit("face"))))


TYPE_VOCABULARY_SQL = f"""
SELECT DISTINCT type_name AS name, 'root' AS origin FROM ({TYPE_TOKENS_ROOT_SQL})
UNION ALL
SELECT DISTINCT type_name AS name, 'face' AS origin FROM ({TYPE_TOKENS_FACES_SQL})
"""


def distinct_rarities(records: DataFrame) -> DataFrame:
    return records.select("rarity").distinct()


def distinct_layouts(records: DataFrame) -> DataFrame:
    return records.select("layout").distinct()


def distinct_set_types(records: DataFrame) -> DataFrame:
    return records.select(F.col("set_type").alias("name")).distinct()


DISTINCT_RARITIES_SQL = "SELECT DISTINCT rarity FROM card_feed"
DISTINCT_LAYOUTS_SQL = "SELECT DISTINCT layout FROM card_feed"
DISTINCT_SET_TYPES_SQL = "SELECT DISTINCT set_type AS name FROM card_feed"

SET_COLUMNS = ["set_name", "set", "set_search_uri", "set_type", "set_id"]


def sets_from_cards(records: DataFrame) -> DataFrame:
    """Distinct set descriptions carried on the card records, NULLs equal."""
    return records.select(*SET_COLUMNS).distinct()


SETS_FROM_CARDS_SQL = (
    'SELECT DISTINCT set_name, "set", set_search_uri, set_type, set_id FROM card_feed'
)

CONFORMED_SET_COLUMNS = [
    "source_id", "shorthand", "search_uri", "set_type", "name", "icon", "release_date",
]


def conform_card_sets(card_sets: DataFrame) -> DataFrame:
    """Sets described by card records, in warehouse shape (no icon, no date)."""
    return card_sets.select(
        F.col("set_id").alias("source_id"),
        F.col("set").alias("shorthand"),
        F.col("set_search_uri").alias("search_uri"),
        "set_type",
        F.col("set_name").alias("name"),
        F.lit(None).cast("string").alias("icon"),
        F.lit(None).cast("date").alias("release_date"),
    )


def conform_catalog_sets(catalog: DataFrame) -> DataFrame:
    """Sets of the upstream catalog in warehouse shape; the date is parsed strictly."""
    return catalog.select(
        F.col("id").alias("source_id"),
        F.col("code").alias("shorthand"),
        "search_uri",
        "set_type",
        "name",
        F.col("icon_svg_uri").alias("icon"),
        parse_iso_date("released_at", "release date").alias("release_date"),
    )


def conform_sets(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Both set shapes mapped to one, tagged with their origin, distinct rows."""
    cards = conform_card_sets(sets_from_cards(records)).withColumn("origin", F.lit("cards"))
    cat = conform_catalog_sets(catalog.distinct()).withColumn("origin", F.lit("catalog"))
    return cards.unionByName(cat).distinct()


CONFORM_SETS_SQL = """
SELECT DISTINCT * FROM (
  SELECT set_id AS source_id, "set" AS shorthand, set_search_uri AS search_uri, set_type,
         set_name AS name, CAST(NULL AS VARCHAR) AS icon, CAST(NULL AS DATE) AS release_date,
         'cards' AS origin
  FROM card_feed
  UNION ALL
  SELECT id, code, search_uri, set_type, name, icon_svg_uri, CAST(released_at AS DATE), 'catalog'
  FROM set_catalog
)
"""


def one_record_per_id(records: DataFrame, within: str | None = None) -> DataFrame:
    """Reduce the feed to one record per card id, or per id and value of the column ``within``.

    The kept record is the least by (collector_number, image, flavour text),
    NULLs first, with the whole record as the final tie-break so the choice is
    deterministic. Repeated ids are found from the id column alone; only their
    records are compared, and all others pass through without a shuffle while
    the list of repeated ids is small enough to broadcast.
    """
    cols = records.columns
    keys = ["id"] if within is None else ["id", within]
    repeated = written(records.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.count(F.lit(1)).alias("_n"))
                       .filter("_n > 1").drop("_n"), "repeated-ids")
    same_id = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    key = F.struct(
        F.col("collector_number").alias("k1"),
        F.col("image_uris.normal").alias("k2"),
        F.col("flavor_text").alias("k3"),
        F.struct(*cols).alias("rec"),
    )
    least = (records.join(repeated, same_id, "left_semi").groupBy(*keys).agg(F.min(key).alias("m"))
             .select(*[F.col(f"m.rec.{c}").alias(c) for c in cols]))
    return records.join(repeated, same_id, "left_anti").unionByName(least)


# The same tie-break in SQL: every feed column in schema order, NULLs first.
ONE_PER_ID_TIE_BREAK = ", ".join(
    f'"{f.name}" NULLS FIRST' for f in BULK_CARD.fields)


def feed_duplicate_ids(records: DataFrame) -> DataFrame:
    """Card ids found in two or more records, with their number of distinct records.

    Only ids counted twice are compared record by record, so whole records are
    shuffled for the repeated ids alone.
    """
    repeated = (records.groupBy("id").agg(F.count(F.lit(1)).alias("n_records"))
                .filter(F.col("n_records") >= 2))
    variants = (records.join(repeated.select("id"), "id", "left_semi")
                .groupBy(*records.columns).count()
                .groupBy("id").agg(F.count(F.lit(1)).alias("n_variants")))
    return repeated.join(variants, "id").select("id", "n_records", "n_variants")


FEED_DUPLICATE_IDS_SQL = """
WITH r AS (SELECT id, count(*) AS n_records FROM card_feed GROUP BY id HAVING count(*) >= 2),
v AS (SELECT id, count(*) AS n_variants FROM (SELECT DISTINCT * FROM card_feed) GROUP BY id)
SELECT r.id, r.n_records, v.n_variants FROM r JOIN v USING (id)
"""
