"""Repairs of stored tables that insert-only loads never make.

``merge_double_inserts`` undoes sets and cards that were inserted more than once;
``refreshed_tables`` brings stored cards up to date with the feed. Both return the
tables as they should be; writing them is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.operators import loads as LD
from manaflow.operators import normalize as N
from manaflow.operators.keys import least_id_by
from manaflow.session import written


def repeated_ids(table: DataFrame) -> DataFrame:
    """For rows that share a ``source_id`` with others: their ``old`` id and the least, ``kept``."""
    shared = (table.groupBy("source_id").agg(F.min("id").alias("kept"), F.count(F.lit(1)).alias("_n"))
              .filter("_n > 1").select("source_id", "kept"))
    return written(table.select(F.col("id").alias("old"), "source_id").join(shared, "source_id")
                   .select("old", "kept"), "repeated-ids")


def removed_ids(repeated: DataFrame) -> DataFrame:
    return repeated.filter("old != kept")


def _moved(rows: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """``rows`` with ``key`` pointing to the id that stays; dangling and NULL keys are left alone."""
    return rows.join(removed_ids(repeated), rows[key] == F.col("old"), "left").withColumn(
        key, F.coalesce("kept", key)).select(*rows.columns)


def _moved_by_place(rows: DataFrame, place: str, repeated: DataFrame) -> DataFrame:
    """As ``_moved`` by card id; where rows of several old ids meet on one ``place`` of a card,
    those of the least old id stay. Rows of cards stored once aren't shuffled for it."""
    once = rows.join(repeated, rows["card_id"] == F.col("old"), "left_anti")
    several = rows.join(repeated, rows["card_id"] == F.col("old"))
    first = several.groupBy(F.col("kept").alias("_card"), F.col(place).alias("_place")).agg(
        F.min("old").alias("_first"))
    stay = several.join(first, (F.col("kept") == F.col("_card")) & F.col(place).eqNullSafe(F.col("_place"))
                        & (F.col("old") == F.col("_first")), "left_semi")
    return once.unionByName(stay.withColumn("card_id", F.col("kept")).select(*rows.columns))


def merge_double_inserts(tables: dict[str, DataFrame], sets: DataFrame, cards: DataFrame) -> dict[str, DataFrame]:
    """The six tables with one row per upstream set and card, and all references moved to it.

    ``sets`` and ``cards`` are the ``repeated_ids`` of the two parent tables. Repeated
    links and type lines are kept once; a user's quantities of one card add up.
    Tables that refer to others come first: written in this order, a repair that was
    stopped is completed by running it again.
    """
    quantities = _moved(tables["collection"], "card_id", cards).groupBy("user_id", "card_id").agg(
        F.sum("quantity").alias("quantity"))

    def without_removed(table: str, repeated: DataFrame) -> DataFrame:
        rows = tables[table]
        return rows.join(removed_ids(repeated), rows["id"] == F.col("old"), "left_anti")
    return {
        "collection": quantities,
        "type_line": _moved_by_place(tables["type_line"], "order", cards).distinct(),
        "card_part": _moved(tables["card_part"], "card_id", cards).distinct(),
        "card_face": _moved_by_place(tables["card_face"], "face_pos", cards),
        "card": _moved(without_removed("card", cards), "card_set_id", sets),
        "card_set": without_removed("card_set", sets),
    }


def refreshed_tables(records: DataFrame, tables: dict[str, DataFrame], card_types: DataFrame) -> dict[str, DataFrame]:
    """Cards, faces, links and type lines as the feed has them now, for cards it still lists.

    ``card_types`` is the whole vocabulary, new tokens included. A record applies to every
    stored card of its id. Ids and the keys of set, rarity and layout stay; so do cards that
    the feed lacks, with all their rows. Only columns that the given tables have are filled.
    """
    cards = tables["card"]
    stored = cards.select(F.col("id").alias("_card"), F.col("source_id").alias("_source"))
    one = N.one_record_per_id(records)
    # Each record under the id of its stored card, which the flattening then carries along.
    listed = written(one.join(stored, one["id"] == stored["_source"]).withColumn("id", F.col("_card"))
                     .select(*one.columns), "listed-cards")
    values = {name: value for name, value in LD.card_values().items() if name in cards.columns}
    news = listed.select(F.col("id").alias("_id"), F.struct(*[v.alias(c) for c, v in values.items()]).alias("_new"))
    type_ids = least_id_by([card_types], "name", key_alias="type_name", id_alias="type_id")
    fresh = {
        "card_face": LD.face_values(N.card_faces(listed).withColumnRenamed("id", "card_id")),
        "card_part": N.card_parts(listed).distinct(),
        "type_line": N.card_type_tokens(listed).withColumnRenamed("id", "card_id").join(type_ids, "type_name"),
    }
    ids = listed.select(F.col("id").alias("_id"))
    return {
        "card": cards.join(news, cards["id"] == news["_id"], "left").select(*[
            F.when(F.col("_id").isNotNull(), F.col(f"_new.{c}")).otherwise(cards[c]).alias(c) if c in values else cards[c]
            for c in cards.columns]),
        **{name: tables[name].join(ids, tables[name]["card_id"] == ids["_id"], "left_anti").unionByName(
            rows.select(*tables[name].columns)) for name, rows in fresh.items()},
    }


def count_changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many rows ``after`` has beyond ``before``, and the reverse; repeats count, NULLs are equal."""
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    left = both.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).agg(
        F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return int(left[0] or 0), int(left[1] or 0)
