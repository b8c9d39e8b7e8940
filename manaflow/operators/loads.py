"""Incremental loads: the rows each warehouse table lacks, with ids assigned.

Loads are insert-only. Each function returns the rows to append; a stored row
and its id never change. New ids continue after the largest stored id in a
stated order, so the same input always gets the same ids whatever the
partitioning. Parents resolve before children: callers pass the current
parent tables (stored rows plus the rows just added).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.functions.columns import blank_to_null, parse_iso_date
from manaflow.operators import normalize as N
from manaflow.operators.catalog import new_catalog_sets
from manaflow.operators.keys import (
    assign_sequential_ids, least_id_by, max_id, new_rows,
)

CARD_OUT_COLUMNS = [
    "id", "source_id", "name", "mana_cost", "text", "flavor", "artist", "collector_number",
    "power", "toughness", "card_set_id", "converted_cost", "oracle_id", "rarity_id",
    "layout_id", "loyalty", "image",
]
SET_OUT_COLUMNS = [
    "id", "source_id", "shorthand", "search_uri", "set_type_id", "name", "icon", "release_date",
]
FACE_OUT_COLUMNS = [
    "card_id", "face_pos", "object", "name", "mana_cost", "oracle_text", "converted_cost",
    "flavour_text", "loyalty", "oracle_id", "power", "toughness", "image",
]


def _require(c: F.Column, message: str) -> F.Column:
    """The value of ``c``; a NULL fails the job when the row is materialised."""
    return F.coalesce(c, F.raise_error(F.lit(message)))


def new_names(names: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct non-NULL names equal to no stored name, with ids after the stored ones.

    Names compare exactly; ids follow ascending binary string order.
    """
    fresh = names.select("name").filter(F.col("name").isNotNull()).distinct()
    fresh = fresh.join(stored.select("name"), "name", "left_anti")
    return assign_sequential_ids(fresh, ["name"], max_id(stored)).select("id", "name")


def load_set_types(records: DataFrame, stored_set_types: DataFrame) -> DataFrame:
    """Set types named by the feed's sets that the warehouse lacks."""
    return new_names(records.select(F.col("set_type").alias("name")), stored_set_types)


def load_rarities(records: DataFrame, stored_rarities: DataFrame) -> DataFrame:
    return new_names(records.select(F.col("rarity").alias("name")), stored_rarities)


def load_layouts(records: DataFrame, stored_layouts: DataFrame) -> DataFrame:
    return new_names(records.select(F.col("layout").alias("name")), stored_layouts)


def load_card_types(records: DataFrame, stored_card_types: DataFrame) -> DataFrame:
    """Type tokens of root and face lines the vocabulary lacks, each once."""
    tokens = N.card_type_tokens(records).select(F.col("type_name").alias("name"))
    return new_names(tokens, stored_card_types)


def _set_type_ids(set_types: DataFrame) -> DataFrame:
    return (least_id_by([set_types], "name", key_alias="set_type",
                                          id_alias="set_type_id"))


def _new_sets(shaped: DataFrame, stored_sets: DataFrame, set_types: DataFrame) -> DataFrame:
    resolved = shaped.join(_set_type_ids(set_types), "set_type", "left").withColumn(
        "set_type_id", _require(F.col("set_type_id"), "a set type has no id"))
    return assign_sequential_ids(resolved.drop("set_type"), ["source_id"],
                                 max_id(stored_sets)).select(*SET_OUT_COLUMNS)


def load_sets(records: DataFrame, stored_sets: DataFrame, set_types: DataFrame) -> DataFrame:
    """Sets named by the feed that the warehouse lacks, one per set id.

    ``set_types`` is the whole set-type table, stored rows plus new ones. A set
    id carried with several descriptions keeps the least (code, name, search
    uri, set type), NULLs first.
    """
    candidates = N.sets_from_cards(records).join(
        stored_sets.select(F.col("source_id").alias("set_id")), "set_id", "left_anti")
    best = candidates.groupBy("set_id").agg(
        F.min(F.struct("set", "set_name", "set_search_uri", "set_type")).alias("m"))
    shaped = best.select(
        F.col("set_id").alias("source_id"), F.col("m.set").alias("shorthand"),
        F.col("m.set_search_uri").alias("search_uri"), F.col("m.set_name").alias("name"),
        F.lit(None).cast("string").alias("icon"), F.lit(None).cast("date").alias("release_date"),
        F.col("m.set_type").alias("set_type"))
    return _new_sets(shaped, stored_sets, set_types)


def load_catalog_set_types(catalog: DataFrame, stored_sets: DataFrame,
                           stored_set_types: DataFrame) -> DataFrame:
    """Set types of catalog sets new to the warehouse that the warehouse lacks."""
    names = new_catalog_sets(catalog, stored_sets).select(F.col("set_type").alias("name"))
    return new_names(names, stored_set_types)


def load_catalog_sets(catalog: DataFrame, stored_sets: DataFrame,
                      set_types: DataFrame) -> DataFrame:
    """Catalog sets new to the warehouse, with icon, release date and set type key."""
    shaped = new_catalog_sets(catalog, stored_sets).select(
        F.col("id").alias("source_id"), F.col("code").alias("shorthand"), "search_uri", "name",
        F.col("icon_svg_uri").alias("icon"),
        parse_iso_date("released_at", "release date").alias("release_date"), "set_type")
    return _new_sets(shaped, stored_sets, set_types)


def card_values() -> dict[str, F.Column]:
    """What a card row takes from its record as it is, by warehouse column."""
    return {
        "name": F.col("name"), "mana_cost": blank_to_null("mana_cost"), "text": F.col("oracle_text"),
        "flavor": F.col("flavor_text"), "artist": F.col("artist"),
        "collector_number": F.col("collector_number"), "power": F.col("power"),
        "toughness": F.col("toughness"), "converted_cost": F.col("cmc"),
        "oracle_id": F.col("oracle_id"), "loyalty": F.col("loyalty"),
        "image": F.when(F.col("card_faces").isNull(), F.col("image_uris.normal")),
    }


def face_values(faces: DataFrame) -> DataFrame:
    """Flattened faces that carry their ``card_id``, in warehouse shape."""
    return faces.withColumnsRenamed({"cmc": "converted_cost", "flavor_text": "flavour_text"}).select(
        *FACE_OUT_COLUMNS)


def load_cards(records: DataFrame, stored_cards: DataFrame, card_sets: DataFrame,
               rarities: DataFrame, layouts: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Cards of the feed that the warehouse lacks, one per card id.

    ``card_sets``, ``rarities`` and ``layouts`` are the whole current tables. A
    card whose set code has no set id fails the job before anything is
    written; a NULL rarity or layout stays NULL.
    """
    fresh = records.join(stored_cards.select(F.col("source_id").alias("id")), "id", "left_anti")
    if not deduplicated:
        fresh = N.one_record_per_id(fresh)
    set_ids = (least_id_by([card_sets], "shorthand", key_alias="set",
                                             id_alias="card_set_id"))
    rarity_ids = (rarities.select(F.col("name").alias("rarity"),
                                                    F.col("id").alias("rarity_id")))
    layout_ids = (layouts.select(F.col("name").alias("layout"),
                                                   F.col("id").alias("layout_id")))
    shaped = (fresh.join(set_ids, "set", "left").join(rarity_ids, "rarity", "left")
              .join(layout_ids, "layout", "left")
              .select(
                  F.col("id").alias("source_id"), "rarity_id", "layout_id",
                  _require(F.col("card_set_id"), "a card's set has no id").alias("card_set_id"),
                  *[value.alias(name) for name, value in card_values().items()],
              ))
    return assign_sequential_ids(shaped, ["source_id"], max_id(stored_cards)).select(
        *CARD_OUT_COLUMNS)


def card_ids(cards: DataFrame) -> DataFrame:
    """The least card id per source id over the whole current card table."""
    return least_id_by([cards], "source_id", id_alias="card_id")


def load_card_faces(one_per_id: DataFrame, cards: DataFrame, stored_faces: DataFrame,
                    ids: DataFrame | None = None) -> DataFrame:
    """Faces of cards that have no stored face yet; one stored face blocks the card.

    ``one_per_id`` is the feed reduced to one record per id; ``cards`` the
    whole current card table; ``ids`` its least id per source id, when the
    caller has it already.
    """
    faced = cards.join(stored_faces.select(F.col("card_id").alias("id")).distinct(), "id",
                       "left_semi").select(F.col("source_id").alias("id")).distinct()
    faces = N.card_faces(one_per_id).join(faced, "id", "left_anti")
    ids = card_ids(cards) if ids is None else ids
    return face_values(faces.join(ids.withColumnRenamed("source_id", "id"), "id"))


def load_card_parts(one_per_id: DataFrame, cards: DataFrame, stored_parts: DataFrame,
                    ids: DataFrame | None = None) -> DataFrame:
    """Distinct feed links the warehouse lacks, keyed by card id; NULLs compare equal.

    The related card stays a source id and need not be stored.
    """
    ids = card_ids(cards) if ids is None else ids
    parts = N.card_parts(one_per_id).withColumnRenamed("card_id", "source_id").join(
        ids, "source_id").select("card_id", "object", "component", "related_card")
    cols = ["card_id", "object", "component", "related_card"]
    return new_rows(parts.distinct(), stored_parts, [(c, c) for c in cols])


def load_type_lines(one_per_id: DataFrame, cards: DataFrame, card_types: DataFrame,
                    stored_type_lines: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Ordered (card id, type id, position) rows the type-line table lacks."""
    tokens = N.card_type_tokens(one_per_id).withColumnRenamed("id", "source_id")
    type_ids = (least_id_by([card_types], "name", key_alias="type_name",
                                              id_alias="type_id"))
    ids = card_ids(cards) if ids is None else ids
    rows = (tokens.join(ids, "source_id").join(type_ids, "type_name")
            .select("card_id", "type_id", "order").distinct())
    cols = ["card_id", "type_id", "order"]
    return new_rows(rows, stored_type_lines, [(c, c) for c in cols])
