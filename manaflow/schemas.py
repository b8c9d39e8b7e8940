"""Declared schemas for the card feed, the upstream catalog and the warehouse.

Reading with a declared schema replaces inference: absent fields become NULL,
extra fields are ignored, and a mistyped field fails a FAILFAST read instead of
silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()

IMAGE_URIS = T.StructType([T.StructField("normal", S)])

CARD_FACE = T.StructType(
    [
        T.StructField("object", S),
        T.StructField("name", S),
        T.StructField("mana_cost", S),
        T.StructField("oracle_text", S),
        T.StructField("cmc", D),
        T.StructField("flavor_text", S),
        T.StructField("loyalty", S),
        T.StructField("oracle_id", S),
        T.StructField("power", S),
        T.StructField("toughness", S),
        T.StructField("type_line", S),
        T.StructField("image_uris", IMAGE_URIS),
    ]
)

CARD_PART = T.StructType(
    [
        T.StructField("object", S),
        T.StructField("component", S),
        T.StructField("id", S),
    ]
)

# The nineteen card columns every transform relies on, in their fixed order.
CARD_COLUMNS = [
    "name", "mana_cost", "oracle_text", "flavor_text", "artist", "collector_number",
    "power", "toughness", "set", "id", "cmc", "oracle_id", "rarity", "layout",
    "card_faces", "image_uris", "loyalty", "type_line", "all_parts",
]

# Set fields carried on each card record; only the set extraction reads them.
CARD_SET_COLUMNS = ["set_id", "set_name", "set_type", "set_search_uri"]

_FIELD_TYPES = {
    "cmc": D,
    "card_faces": T.ArrayType(CARD_FACE),
    "image_uris": IMAGE_URIS,
    "all_parts": T.ArrayType(CARD_PART),
}

CARD_RECORD = T.StructType(
    [T.StructField(c, _FIELD_TYPES.get(c, S)) for c in CARD_COLUMNS + CARD_SET_COLUMNS]
)

# Card records plus the fields a bulk file also carries and no transform needs.
BULK_CARD = T.StructType(
    CARD_RECORD.fields + [T.StructField("lang", S), T.StructField("released_at", S)]
)

CATALOG_SET = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("object", S),
        T.StructField("code", S),
        T.StructField("name", S),
        T.StructField("set_type", S),
        T.StructField("search_uri", S),
        T.StructField("icon_svg_uri", S),
        T.StructField("released_at", S),
        T.StructField("card_count", L),
        T.StructField("digital", T.BooleanType()),
        T.StructField("parent_set_code", S),
    ]
)

CATALOG_ENVELOPE = T.StructType(
    [
        T.StructField("object", S),
        T.StructField("has_more", T.BooleanType()),
        T.StructField("data", T.ArrayType(CATALOG_SET)),
    ]
)

CARD_PAGE = T.StructType(
    [
        T.StructField("set_code", S),
        T.StructField("request_uri", S),
        T.StructField("next_page", S),
        T.StructField("has_more", T.BooleanType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("data", T.ArrayType(CARD_RECORD)),
    ]
)


def _table(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


# Warehouse tables, in snake_case.
WAREHOUSE = {
    "set_type": _table(("id", L), ("name", S)),
    "card_set": _table(
        ("id", L), ("source_id", S), ("shorthand", S), ("search_uri", S),
        ("set_type_id", L), ("name", S), ("icon", S), ("release_date", T.DateType()),
    ),
    "rarity": _table(("id", L), ("name", S)),
    "layout": _table(("id", L), ("name", S)),
    "card_type": _table(("id", L), ("name", S)),
    "card": _table(
        ("id", L), ("source_id", S), ("name", S), ("mana_cost", S), ("text", S),
        ("flavor", S), ("artist", S), ("collector_number", S), ("power", S),
        ("toughness", S), ("card_set_id", L), ("converted_cost", D), ("oracle_id", S),
        ("rarity_id", L), ("layout_id", L), ("loyalty", S), ("image", S),
    ),
    "card_face": _table(
        ("card_id", L), ("face_pos", I), ("object", S), ("name", S), ("mana_cost", S),
        ("oracle_text", S), ("converted_cost", D), ("flavour_text", S), ("loyalty", S),
        ("oracle_id", S), ("power", S), ("toughness", S), ("image", S),
    ),
    "card_part": _table(("card_id", L), ("object", S), ("component", S), ("related_card", S)),
    "type_line": _table(("card_id", L), ("type_id", L), ("order", I)),
    "game": _table(("name", S), ("last_updated", T.TimestampType())),
    "account": _table(("id", L), ("uid", S), ("username", S), ("created_at", T.TimestampType())),
    "collection": _table(("user_id", L), ("card_id", L), ("quantity", L)),
}

# Warehouse tables filled by the bulk load, parents before children.
LOAD_ORDER = [
    "set_type", "card_set", "rarity", "layout", "card_type",
    "card", "card_face", "card_part", "type_line",
]
