"""Complete card documents, put together again from the normalised warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["card_id", "source_id", "name", "set_code", "set_name", "set_type", "release_date", "type_line",
                    "type_gaps", "image", "n_faces", "n_links"]


def card_documents(cards: DataFrame, sets: DataFrame, set_types: DataFrame, faces: DataFrame, parts: DataFrame,
                   type_lines: DataFrame, card_types: DataFrame) -> DataFrame:
    """One document for each stored card, with its ``faces`` and ``links`` nested.

    The type line is joined from the card's stored tokens; ``type_gaps`` counts the
    positions that have none. A card without an image of its own has that of its first
    face with one. A card's faces, links and tokens are few, so that gathering them per card keeps
    every group small.
    """
    face = F.struct("face_pos", *(c for c in faces.columns if c not in ("card_id", "face_pos")))
    nested_faces = faces.groupBy("card_id").agg(F.array_sort(F.collect_list(face)).alias("faces"))
    link = F.struct(*(c for c in parts.columns if c != "card_id"))
    links = parts.distinct().groupBy("card_id").agg(F.array_sort(F.collect_list(link)).alias("links"))
    tokens = type_lines.distinct().join(
        card_types.select(F.col("id").alias("type_id"), F.col("name").alias("token")), "type_id", "left")
    known = F.when(F.col("token").isNotNull(), F.struct("order", "type_id", "token"))
    lines = tokens.groupBy("card_id").agg(
        F.array_sort(F.collect_list(known)).alias("tokens"), F.max("order").alias("last"),
        F.count_distinct(F.when(F.col("token").isNotNull() & (F.col("order") >= 1), F.col("order"))).alias("filled"))
    described = sets.select(F.col("id").alias("card_set_id"), F.col("shorthand").alias("set_code"),
                            F.col("name").alias("set_name"), "release_date", "set_type_id").join(
        set_types.select(F.col("id").alias("set_type_id"), F.col("name").alias("set_type")), "set_type_id", "left")
    whole = (cards.select(F.col("id").alias("card_id"), "source_id", "name", "card_set_id", "image")
             .join(described, "card_set_id", "left").join(nested_faces, "card_id", "left")
             .join(links, "card_id", "left").join(lines, "card_id", "left"))
    own = {
        "type_line": F.when(F.size("tokens") > 0, F.array_join("tokens.token", " ")),
        "type_gaps": F.greatest(F.coalesce("last", F.lit(0)) - F.coalesce("filled", F.lit(0)), F.lit(0)).cast("long"),
        "image": F.coalesce("image", F.get(F.filter("faces.image", lambda i: i.isNotNull()), F.lit(0))),
        "n_faces": F.coalesce(F.size("faces"), F.lit(0)).cast("long"),
        "n_links": F.coalesce(F.size("links"), F.lit(0)).cast("long"),
    }
    return whole.select(*(own[c].alias(c) if c in own else c for c in DOCUMENT_COLUMNS), "faces", "links")


CARD_DOCUMENTS_SQL = """
WITH t AS (SELECT DISTINCT l.card_id, l."order", l.type_id, k.name FROM stored_type_lines l
           LEFT JOIN stored_card_types k ON k.id = l.type_id),
line AS (SELECT card_id, string_agg(name, ' ' ORDER BY "order", type_id) AS type_line,
                max("order") - count(DISTINCT "order") FILTER (name IS NOT NULL AND "order" >= 1) AS type_gaps
         FROM t GROUP BY card_id),
face AS (SELECT card_id, count(*) AS n, arg_min(image, face_pos) FILTER (image IS NOT NULL) AS image
         FROM stored_faces GROUP BY card_id),
link AS (SELECT card_id, count(*) AS n FROM (SELECT DISTINCT * FROM stored_parts) GROUP BY card_id)
SELECT c.id AS card_id, c.source_id, c.name, s.shorthand AS set_code, s.name AS set_name, y.name AS set_type,
       s.release_date, line.type_line, coalesce(line.type_gaps, 0) AS type_gaps, coalesce(c.image, face.image) AS image,
       coalesce(face.n, 0) AS n_faces, coalesce(link.n, 0) AS n_links
FROM stored_cards c LEFT JOIN stored_sets s ON s.id = c.card_set_id LEFT JOIN stored_set_types y ON y.id = s.set_type_id
LEFT JOIN line ON line.card_id = c.id LEFT JOIN face ON face.card_id = c.id LEFT JOIN link ON link.card_id = c.id
"""
