"""Jobs over landed result pages of the card search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.operators import catalog as C
from manaflow.operators import pages as PG
from manaflow.operators.edits import edited_sets
from manaflow.session import new_run_folder
from manaflow.sources import inputs


def scan_card_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the stale sets' latest pages; their broken chains are written as a report."""
    pages, catalog = inputs.card_pages(spark, folder), inputs.set_catalog(spark, folder)
    stored_sets = inputs.stored(spark, folder, "stored_sets")
    stored_cards = inputs.stored(spark, folder, "stored_cards")
    chosen = C.stale_sets(catalog, stored_cards, stored_sets).select(
        F.col("code").alias("set_code")).distinct()
    PG.broken_page_chains(pages.join(chosen, "set_code", "left_semi")).write.parquet(
        new_run_folder(spark, "broken-page-chains"))
    return PG.scan_card_pages(pages, catalog, stored_sets, stored_cards)


def broken_page_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    return PG.broken_page_chains(inputs.card_pages(spark, folder))


def page_chain_order_job(spark: SparkSession, folder: str) -> DataFrame:
    return PG.page_chain_order(inputs.card_pages(spark, folder))


def stale_set_card_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    return PG.stale_set_card_diff(inputs.card_pages(spark, folder),
                                  inputs.set_catalog(spark, folder),
                                  inputs.stored(spark, folder, "stored_sets"),
                                  inputs.stored(spark, folder, "stored_cards"))


def edited_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return edited_sets(inputs.card_pages(spark, folder), inputs.set_catalog(spark, folder),
                       inputs.stored(spark, folder, "stored_sets"), inputs.stored(spark, folder, "stored_cards"))


SCAN_CARD_PAGES_SQL = f"""
WITH st AS ({C.STALE_SETS_SQL}),
l AS (SELECT * FROM card_pages WHERE set_code IN (SELECT code FROM st)
      QUALIFY row_number() OVER (PARTITION BY request_uri
                                 ORDER BY fetched_at DESC, set_code DESC) = 1),
r AS (SELECT set_code, request_uri, unnest(data) AS rec, generate_subscripts(data, 1) AS position
      FROM l WHERE len(data) > 0)
SELECT set_code, request_uri, CAST(position AS INTEGER) AS position, rec.id AS id,
       rec.name AS name, rec.layout AS layout
FROM r
"""

BROKEN_PAGE_CHAINS_SQL = """
SELECT DISTINCT p.set_code, p.next_page AS missing_uri FROM card_pages p
WHERE p.has_more AND NOT EXISTS (
  SELECT 1 FROM card_pages q WHERE q.set_code = p.set_code AND q.request_uri = p.next_page)
"""

PAGE_CHAIN_ORDER_SQL = """
WITH RECURSIVE n AS (
  SELECT set_code, request_uri AS node, next_page AS link FROM card_pages
  QUALIFY row_number() OVER (PARTITION BY set_code, request_uri ORDER BY fetched_at DESC) = 1
),
s AS (SELECT n.set_code, n.node, n.link AS nxt FROM n
      WHERE EXISTS (SELECT 1 FROM n m WHERE m.set_code = n.set_code AND m.node = n.link)),
h AS (SELECT set_code, node FROM n
      WHERE NOT EXISTS (SELECT 1 FROM n m WHERE m.set_code = n.set_code AND m.link = n.node)),
walk(set_code, node, head, step) AS (
  SELECT set_code, node, node, 1 FROM h
  UNION ALL
  SELECT w.set_code, s.nxt, w.head, w.step + 1 FROM walk w
  JOIN s ON s.set_code = w.set_code AND s.node = w.node
  WHERE w.step <= (SELECT count(*) FROM n)
)
SELECT set_code, node AS request_uri, head AS head_uri, CAST(step AS INTEGER) AS step FROM walk
QUALIFY row_number() OVER (PARTITION BY set_code, node ORDER BY step, head) = 1
"""

STALE_SET_CARD_DIFF_SQL = f"""
WITH st AS (SELECT DISTINCT code FROM ({C.STALE_SETS_SQL})
            WHERE code IN (SELECT set_code FROM card_pages)),
up AS (SELECT DISTINCT set_code AS code, id AS card_id FROM ({SCAN_CARD_PAGES_SQL})
       WHERE set_code IN (SELECT code FROM st)),
sd AS (SELECT DISTINCT s.shorthand AS code, c.source_id AS card_id
       FROM stored_cards c JOIN stored_sets s ON c.card_set_id = s.id
       WHERE s.shorthand IN (SELECT code FROM st))
SELECT code, card_id, 'new' AS status FROM (SELECT * FROM up EXCEPT SELECT * FROM sd)
UNION ALL
SELECT code, card_id, 'missing' AS status FROM (SELECT * FROM sd EXCEPT SELECT * FROM up)
"""


def set_card_count_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return PG.set_card_count_drift(inputs.set_catalog(spark, folder),
                                   inputs.stored(spark, folder, "stored_sets"),
                                   inputs.stored(spark, folder, "stored_cards"),
                                   inputs.card_pages(spark, folder))


SET_CARD_COUNT_DRIFT_SQL = f"""
WITH n AS ({C.CARDS_PER_SET_SQL}),
l AS (SELECT * FROM card_pages QUALIFY row_number() OVER (PARTITION BY request_uri
                                        ORDER BY fetched_at DESC, set_code DESC) = 1),
p AS (SELECT set_code AS code, count(DISTINCT rec.id) AS page_cards
      FROM (SELECT set_code, unnest(data) AS rec FROM l WHERE len(data) > 0) GROUP BY 1),
g AS (SELECT DISTINCT set_code AS code FROM ({BROKEN_PAGE_CHAINS_SQL}))
SELECT c.id, c.code, c.card_count, n.db_count, p.page_cards, c.code IN (SELECT code FROM g) AS has_gap
FROM (SELECT DISTINCT id, code, card_count FROM set_catalog) c
LEFT JOIN n ON n.shorthand = c.code LEFT JOIN p ON p.code = c.code
"""
