"""Jobs that repair or refresh stored tables and report what changed.

Each writes whole updated tables into a new warehouse over the stored snapshot;
``repair`` and ``refresh`` do the same to a live warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.operators import loads as LD
from manaflow.operators import normalize as N
from manaflow.operators import upkeep as U
from manaflow.plans.load_jobs import LOAD_CHAIN_SQL
from manaflow.session import new_run_folder
from manaflow.sources import inputs
from manaflow.sources.warehouse import SNAPSHOT_TABLES, TYPE_LINE_SNAPSHOT, Warehouse

REPAIRED = ["card_set", "card", "card_face", "card_part", "type_line", "collection"]
REFRESHED = ["card", "card_face", "card_part", "type_line"]


def repair(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Merge sets and cards of ``wh`` that were inserted more than once.

    One row per table: its rows before and after, and how many referred to a removed id.
    """
    tables = {name: wh.read(name) for name in REPAIRED}
    sets, cards = U.repeated_ids(tables["card_set"]), U.repeated_ids(tables["card"])
    report = {}
    for name, rows in U.merge_double_inserts(tables, sets, cards).items():
        before, moved = tables[name].count(), 0
        if name != "card_set":
            key, repeated = ("card_set_id", sets) if name == "card" else ("card_id", cards)
            moved = tables[name].join(U.removed_ids(repeated), F.col(key) == F.col("old"), "left_semi").count()
        wh.replace(name, rows)
        report[name] = (name, before, wh.read(name).count(), moved)
    return spark.createDataFrame([report[name] for name in REPAIRED],
                                 "table string, rows_before long, rows_after long, rows_moved long")


def refresh(spark: SparkSession, records: DataFrame, wh: Warehouse,
            columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Bring the cards stored in ``wh`` up to date with the feed ``records``.

    ``columns`` names the columns that a table really has, where its snapshot lacks some.
    One row per table: how many rows are there that weren't before, and the reverse.
    """
    wh.append("card_type", LD.load_card_types(records, wh.read("card_type")))
    tables = {name: wh.read(name).select(*(columns or {}).get(name, ["*"])) for name in REFRESHED}
    report = []
    for name, rows in U.refreshed_tables(records, tables, wh.read("card_type")).items():
        wh.replace(name, rows)
        report.append((name, *U.count_changes(tables[name], wh.read(name).select(*tables[name].columns))))
    return spark.createDataFrame(report, "table string, rows_added long, rows_removed long")


def _warehouse(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    return Warehouse.from_snapshot(spark, folder, new_run_folder(spark, purpose), type_lines=True)


def merge_double_inserts_job(spark: SparkSession, folder: str) -> DataFrame:
    return repair(spark, _warehouse(spark, folder, "merge"))


def refresh_stored_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    columns = {table: inputs.stored(spark, folder, source).columns
               for source, table in (SNAPSHOT_TABLES | TYPE_LINE_SNAPSHOT).items() if table in REFRESHED}
    return refresh(spark, inputs.card_feed(spark, folder), _warehouse(spark, folder, "refresh"), columns)


MERGE_DOUBLE_INSERTS_SQL = """
WITH s AS (SELECT id, min(id) OVER (PARTITION BY source_id) AS kept FROM stored_sets),
c AS (SELECT id, min(id) OVER (PARTITION BY source_id) AS kept FROM stored_cards),
gone AS (SELECT id FROM c WHERE id <> kept),
f AS (SELECT coalesce(c.kept, f.card_id) AS card, f.* FROM stored_faces f LEFT JOIN c ON c.id = f.card_id),
p AS (SELECT coalesce(c.kept, p.card_id) AS card, p.* FROM stored_parts p LEFT JOIN c ON c.id = p.card_id),
t AS (SELECT coalesce(c.kept, t.card_id) AS card, t.* FROM stored_type_lines t LEFT JOIN c ON c.id = t.card_id),
q AS (SELECT coalesce(c.kept, q.card_id) AS card, q.* FROM stored_collection q LEFT JOIN c ON c.id = q.card_id)
SELECT 'card_set' AS "table", count(*) AS rows_before, count(DISTINCT kept) AS rows_after, 0 AS rows_moved FROM s
UNION ALL
SELECT 'card', count(*), (SELECT count(DISTINCT kept) FROM c),
       count(*) FILTER (WHERE card_set_id IN (SELECT id FROM s WHERE id <> kept)) FROM stored_cards
UNION ALL
SELECT 'card_face', count(*),
       (SELECT count(*) FROM (SELECT card FROM f QUALIFY card_id = min(card_id) OVER (PARTITION BY card, face_pos))),
       count(*) FILTER (WHERE card_id IN (SELECT id FROM gone)) FROM f
UNION ALL
SELECT 'card_part', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT card, object, component, related_card FROM p)),
       count(*) FILTER (WHERE card_id IN (SELECT id FROM gone)) FROM p
UNION ALL
SELECT 'type_line', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT card, type_id, "order" FROM (
          SELECT * FROM t QUALIFY card_id = min(card_id) OVER (PARTITION BY card, "order")))),
       count(*) FILTER (WHERE card_id IN (SELECT id FROM gone)) FROM t
UNION ALL
SELECT 'collection', count(*), (SELECT count(*) FROM (SELECT DISTINCT user_id, card FROM q)),
       count(*) FILTER (WHERE card_id IN (SELECT id FROM gone)) FROM q
"""

_REFRESHED_ROWS = {
    "card": ("""SELECT id, name, collector_number, oracle_id, converted_cost, image FROM stored_cards
                WHERE source_id IN (SELECT id FROM one)""",
             """SELECT id, name, collector_number, oracle_id, cmc,
                       CASE WHEN card_faces IS NULL THEN image_uris.normal END FROM listed"""),
    "card_face": ("SELECT card_id, face_pos, object, name, oracle_id, image FROM stored_faces",
                  f"""SELECT id, face_pos, object, name, oracle_id, image
                      FROM ({N.CARD_FACES_SQL.replace("FROM card_feed", "FROM listed")})"""),
    "card_part": ("SELECT card_id, object, component, related_card FROM stored_parts",
                  f"SELECT DISTINCT * FROM ({N.CARD_PARTS_SQL.replace('FROM card_feed', 'FROM listed')})"),
    "type_line": ('SELECT card_id, type_id, "order" FROM stored_type_lines',
                  f"""SELECT t.id, k.type_id, t."order"
                      FROM ({N.CARD_TYPE_TOKENS_SQL.replace("FROM card_feed", "FROM listed")}) t
                      JOIN type_ids k ON k.name = t.type_name"""),
}


def _changes_sql(table: str) -> str:
    before, after = _REFRESHED_ROWS[table]
    if table != "card":
        before += " WHERE card_id IN (SELECT id FROM listed)"
    return f"""SELECT '{table}' AS "table", (SELECT count(*) FROM (({after}) EXCEPT ALL ({before}))) AS rows_added,
                      (SELECT count(*) FROM (({before}) EXCEPT ALL ({after}))) AS rows_removed"""


REFRESH_STORED_CARDS_SQL = f"""WITH {LOAD_CHAIN_SQL},
listed AS (SELECT c.id, o.* EXCLUDE (id) FROM stored_cards c JOIN one o ON o.id = c.source_id)
""" + " UNION ALL ".join(_changes_sql(table) for table in REFRESHED)
