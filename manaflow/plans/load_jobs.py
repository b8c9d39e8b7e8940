"""Standalone load jobs: the rows each table would gain from one load of the feed.

Each job works out the parent rows it depends on in memory (set types before
sets, sets, rarities and layouts before cards, cards before faces, parts and
type lines), so its answer equals what a full load appends to that table.
The rarity, layout and type-line tables start empty. Each job appends its
rows to its table in a warehouse over the stored snapshot (read in place)
and returns the rows it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from manaflow.operators import loads as LD
from manaflow.operators import normalize as N
from manaflow.operators.catalog import STALE_SETS_SQL, stale_sets
from manaflow.plans.sync_load import stale_page_records
from manaflow.schemas import WAREHOUSE
from manaflow.session import new_run_folder, written
from manaflow.sources import inputs
from manaflow.sources.warehouse import Warehouse


class _FeedLoad:
    """The dependency chain of one feed load over a stored snapshot, built lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._memo: dict[str, DataFrame] = {}

    def _get(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def stored(self, name: str) -> DataFrame:
        return self._get(name, lambda: inputs.stored(self.spark, self.folder, name))

    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], WAREHOUSE[table])

    @property
    def feed(self) -> DataFrame:
        return self._get("feed", lambda: inputs.card_feed(self.spark, self.folder))

    @property
    def one_per_id(self) -> DataFrame:
        """The feed reduced to one record per id, written once: cards, faces, parts and
        type lines each read their columns of it."""
        return self._get("one", lambda: written(N.one_record_per_id(self.feed), "feed-one-per-id"))

    def set_types(self) -> DataFrame:
        return self._get("set_types", lambda: LD.load_set_types(
            self.feed, self.stored("stored_set_types")))

    def sets(self) -> DataFrame:
        def build():
            all_types = self.stored("stored_set_types").select("id", "name").unionByName(
                self.set_types())
            return LD.load_sets(self.feed, self.stored("stored_sets"), all_types)
        return self._get("sets", build)

    def rarities(self) -> DataFrame:
        return self._get("rarities", lambda: LD.load_rarities(self.feed, self.empty("rarity")))

    def layouts(self) -> DataFrame:
        return self._get("layouts", lambda: LD.load_layouts(self.feed, self.empty("layout")))

    def card_types(self) -> DataFrame:
        return self._get("card_types", lambda: LD.load_card_types(
            self.feed, self.stored("stored_card_types")))

    def cards(self) -> DataFrame:
        def build():
            all_sets = self.stored("stored_sets").select("id", "shorthand").unionByName(
                self.sets().select("id", "shorthand"))
            return LD.load_cards(self.one_per_id, self.stored("stored_cards"), all_sets,
                                 self.rarities(), self.layouts(), deduplicated=True)
        return self._get("cards", build)

    def all_cards(self) -> DataFrame:
        return self.stored("stored_cards").select("id", "source_id").unionByName(
            self.cards().select("id", "source_id"))

    def faces(self) -> DataFrame:
        return LD.load_card_faces(self.one_per_id, self.all_cards(), self.stored("stored_faces"))

    def parts(self) -> DataFrame:
        return LD.load_card_parts(self.one_per_id, self.all_cards(), self.stored("stored_parts"))

    def type_lines(self) -> DataFrame:
        all_types = self.stored("stored_card_types").select("id", "name").unionByName(
            self.card_types())
        return LD.load_type_lines(self.one_per_id, self.all_cards(), all_types,
                                  self.empty("type_line"))


def appended(spark: SparkSession, folder: str, table: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``table`` of a new warehouse over the snapshot in ``folder``."""
    wh = Warehouse.from_snapshot(spark, folder, new_run_folder(spark, f"load-{table}"))
    return wh.append(table, rows)


def load_set_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "set_type", _FeedLoad(spark, folder).set_types())


def load_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "card_set", _FeedLoad(spark, folder).sets())


def load_rarities_job(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "rarity", _FeedLoad(spark, folder).rarities())


def load_layouts_job(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "layout", _FeedLoad(spark, folder).layouts())


def load_card_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "card_type", _FeedLoad(spark, folder).card_types())


def load_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "card", _FeedLoad(spark, folder).cards())


def load_card_faces_job(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "card_face", _FeedLoad(spark, folder).faces())


def load_card_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "card_part", _FeedLoad(spark, folder).parts())


def load_type_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "type_line", _FeedLoad(spark, folder).type_lines())


def load_page_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cards of the latest landed pages of stale sets that the warehouse lacks."""
    catalog = inputs.set_catalog(spark, folder)
    stored_sets = inputs.stored(spark, folder, "stored_sets")
    stored_cards = inputs.stored(spark, folder, "stored_cards")
    stored_types = inputs.stored(spark, folder, "stored_set_types")
    records = stale_page_records(inputs.card_pages(spark, folder),
                                 stale_sets(catalog, stored_cards, stored_sets))
    records = written(records, "page-records")
    new_types = LD.load_catalog_set_types(catalog, stored_sets, stored_types)
    all_types = stored_types.select("id", "name").unionByName(new_types)
    new_sets = LD.load_catalog_sets(catalog, stored_sets, all_types)
    all_sets = stored_sets.select("id", "shorthand").unionByName(new_sets.select("id", "shorthand"))
    empty = lambda t: spark.createDataFrame([], WAREHOUSE[t])
    cards = LD.load_cards(records, stored_cards, all_sets,
                          LD.load_rarities(records, empty("rarity")),
                          LD.load_layouts(records, empty("layout")))
    return appended(spark, folder, "card", cards)


def load_catalog_set_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "set_type", LD.load_catalog_set_types(
        inputs.set_catalog(spark, folder), inputs.stored(spark, folder, "stored_sets"),
        inputs.stored(spark, folder, "stored_set_types")))


def load_catalog_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    catalog = inputs.set_catalog(spark, folder)
    stored_sets = inputs.stored(spark, folder, "stored_sets")
    stored_types = inputs.stored(spark, folder, "stored_set_types")
    new_types = LD.load_catalog_set_types(catalog, stored_sets, stored_types)
    all_types = stored_types.select("id", "name").unionByName(new_types)
    return appended(spark, folder, "card_set",
                    LD.load_catalog_sets(catalog, stored_sets, all_types))


def _over(sql: str, relation: str) -> str:
    """A feed query rewritten to read ``relation`` instead of the whole feed."""
    return sql.replace("FROM card_feed", f"FROM {relation}")


# The whole load chain as DuckDB common table expressions.
LOAD_CHAIN_SQL = f"""
one AS (
  SELECT * FROM card_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    collector_number NULLS FIRST, image_uris.normal NULLS FIRST, flavor_text NULLS FIRST,
    {N.ONE_PER_ID_TIE_BREAK}) = 1
),
new_set_types AS (
  SELECT (SELECT coalesce(max(id), 0) FROM stored_set_types) + row_number() OVER (ORDER BY name)
         AS id, name
  FROM (SELECT DISTINCT set_type AS name FROM card_feed WHERE set_type IS NOT NULL
        AND set_type NOT IN (SELECT name FROM stored_set_types))
),
all_set_types AS (SELECT id, name FROM stored_set_types UNION ALL SELECT id, name FROM new_set_types),
set_best AS (
  SELECT * FROM (SELECT DISTINCT set_name, "set", set_search_uri, set_type, set_id FROM card_feed
                 WHERE set_id NOT IN (SELECT source_id FROM stored_sets))
  QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY "set" NULLS FIRST, set_name NULLS FIRST,
          set_search_uri NULLS FIRST, set_type NULLS FIRST) = 1
),
new_sets AS (
  SELECT (SELECT coalesce(max(id), 0) FROM stored_sets) + row_number() OVER (ORDER BY set_id) AS id,
         set_id AS source_id, "set" AS shorthand, set_search_uri AS search_uri,
         (SELECT min(t.id) FROM all_set_types t WHERE t.name = b.set_type) AS set_type_id,
         set_name AS name, CAST(NULL AS VARCHAR) AS icon, CAST(NULL AS DATE) AS release_date
  FROM set_best b
),
all_sets AS (SELECT id, shorthand FROM stored_sets UNION ALL SELECT id, shorthand FROM new_sets),
new_rarities AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name
  FROM (SELECT DISTINCT rarity AS name FROM card_feed WHERE rarity IS NOT NULL)
),
new_layouts AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name
  FROM (SELECT DISTINCT layout AS name FROM card_feed WHERE layout IS NOT NULL)
),
new_cards AS (
  SELECT (SELECT coalesce(max(id), 0) FROM stored_cards) + row_number() OVER (ORDER BY n.id) AS id,
         n.id AS source_id, n.name, nullif(n.mana_cost, '') AS mana_cost, n.oracle_text AS text,
         n.flavor_text AS flavor, n.artist, n.collector_number, n.power, n.toughness,
         (SELECT min(s.id) FROM all_sets s WHERE s.shorthand = n."set") AS card_set_id,
         n.cmc AS converted_cost, n.oracle_id, r.id AS rarity_id, l.id AS layout_id, n.loyalty,
         CASE WHEN n.card_faces IS NULL THEN n.image_uris.normal END AS image
  FROM (SELECT * FROM one WHERE id NOT IN (SELECT source_id FROM stored_cards)) n
  LEFT JOIN new_rarities r ON r.name = n.rarity LEFT JOIN new_layouts l ON l.name = n.layout
),
card_ids AS (
  SELECT source_id, min(id) AS card_id FROM (
    SELECT id, source_id FROM stored_cards UNION ALL SELECT id, source_id FROM new_cards)
  GROUP BY source_id
),
new_card_types AS (
  SELECT (SELECT coalesce(max(id), 0) FROM stored_card_types) + row_number() OVER (ORDER BY name)
         AS id, name
  FROM (SELECT DISTINCT type_name AS name FROM ({N.CARD_TYPE_TOKENS_SQL})
        WHERE type_name NOT IN (SELECT name FROM stored_card_types))
),
type_ids AS (
  SELECT name, min(id) AS type_id FROM (
    SELECT id, name FROM stored_card_types UNION ALL SELECT id, name FROM new_card_types)
  GROUP BY name
),
one_faces AS ({_over(N.CARD_FACES_SQL, "one")}),
one_parts AS ({_over(N.CARD_PARTS_SQL, "one")}),
one_tokens AS ({_over(N.CARD_TYPE_TOKENS_SQL, "one")})
"""

LOAD_SET_TYPES_SQL = f"WITH {LOAD_CHAIN_SQL} SELECT * FROM new_set_types"
LOAD_SETS_SQL = f"WITH {LOAD_CHAIN_SQL} SELECT * FROM new_sets"
LOAD_RARITIES_SQL = f"WITH {LOAD_CHAIN_SQL} SELECT * FROM new_rarities"
LOAD_LAYOUTS_SQL = f"WITH {LOAD_CHAIN_SQL} SELECT * FROM new_layouts"
LOAD_CARD_TYPES_SQL = f"WITH {LOAD_CHAIN_SQL} SELECT * FROM new_card_types"
LOAD_CARDS_SQL = f"WITH {LOAD_CHAIN_SQL} SELECT * FROM new_cards"
LOAD_CARD_FACES_SQL = f"""WITH {LOAD_CHAIN_SQL}
SELECT c.card_id, f.face_pos, f.object, f.name, f.mana_cost, f.oracle_text,
       f.cmc AS converted_cost, f.flavor_text AS flavour_text, f.loyalty, f.oracle_id, f.power,
       f.toughness, f.image
FROM one_faces f JOIN card_ids c ON c.source_id = f.id
WHERE f.id NOT IN (SELECT s.source_id FROM stored_cards s JOIN stored_faces sf ON sf.card_id = s.id)
"""
LOAD_CARD_PARTS_SQL = f"""WITH {LOAD_CHAIN_SQL}
SELECT DISTINCT c.card_id, p.object, p.component, p.related_card
FROM one_parts p JOIN card_ids c ON c.source_id = p.card_id
WHERE NOT EXISTS (SELECT 1 FROM stored_parts s WHERE s.card_id = c.card_id
  AND s.object IS NOT DISTINCT FROM p.object AND s.component IS NOT DISTINCT FROM p.component
  AND s.related_card IS NOT DISTINCT FROM p.related_card)
"""
LOAD_TYPE_LINES_SQL = f"""WITH {LOAD_CHAIN_SQL}
SELECT DISTINCT c.card_id, k.type_id, t."order"
FROM one_tokens t JOIN card_ids c ON c.source_id = t.id JOIN type_ids k ON k.name = t.type_name
"""

_CATALOG_NEW = """
new_catalog AS (
  SELECT DISTINCT id, code, name, set_type, search_uri, icon_svg_uri, released_at, card_count
  FROM set_catalog WHERE id NOT IN (SELECT source_id FROM stored_sets)
),
new_catalog_types AS (
  SELECT (SELECT coalesce(max(id), 0) FROM stored_set_types) + row_number() OVER (ORDER BY name)
         AS id, name
  FROM (SELECT DISTINCT set_type AS name FROM new_catalog WHERE set_type IS NOT NULL
        AND set_type NOT IN (SELECT name FROM stored_set_types))
),
new_catalog_sets AS (
  SELECT (SELECT coalesce(max(id), 0) FROM stored_sets) + row_number() OVER (ORDER BY n.id) AS id,
         n.id AS source_id, n.code AS shorthand, n.search_uri,
         (SELECT min(t.id) FROM (SELECT id, name FROM stored_set_types UNION ALL
                                 SELECT id, name FROM new_catalog_types) t
          WHERE t.name = n.set_type) AS set_type_id,
         n.name, n.icon_svg_uri AS icon, CAST(n.released_at AS DATE) AS release_date
  FROM new_catalog n
)
"""
LOAD_CATALOG_SET_TYPES_SQL = f"WITH {_CATALOG_NEW} SELECT * FROM new_catalog_types"
LOAD_CATALOG_SETS_SQL = f"WITH {_CATALOG_NEW} SELECT * FROM new_catalog_sets"

_PAGE_FEED = """
page_feed AS (
  SELECT unnest(rec) FROM (
    SELECT unnest(data) AS rec FROM card_pages
    WHERE set_code IN (SELECT code FROM (STALE))
    QUALIFY row_number() OVER (PARTITION BY request_uri
                               ORDER BY fetched_at DESC, set_code DESC) = 1)
  WHERE rec.id IS NOT NULL
),
"""
LOAD_PAGE_CARDS_SQL = (
    "WITH " + _PAGE_FEED.replace("(STALE)", f"({STALE_SETS_SQL})")
    + _CATALOG_NEW + ", "
    + LOAD_CHAIN_SQL.replace("FROM card_feed", "FROM page_feed").replace(
        "SELECT id, shorthand FROM new_sets)", "SELECT id, shorthand FROM new_catalog_sets)")
    + " SELECT * FROM new_cards"
)
