"""The warehouse: Parquet tables under a root folder, only ever added to.

A table is a stack of generations, ``<root>/<table>/gen=<g>/seg=<s>/``. An
append writes one new segment to the current generation, so the written
segment is also the staged, countable delta. A whole-table rewrite (set
backfill, game stamp) writes the next generation; readers take only the
latest one. Nothing is deleted, so a stopped job leaves every earlier
state readable and a rerun picks up from the latest complete one.

A warehouse can sit on top of stored tables read in place (``base``): they
are generation 0 of their table, and appends stack on them without copying.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.schemas import WAREHOUSE

# Stored snapshot tables and the warehouse tables they are read as.
SNAPSHOT_TABLES = {
    "stored_set_types": "set_type",
    "stored_sets": "card_set",
    "stored_card_types": "card_type",
    "stored_cards": "card",
    "stored_faces": "card_face",
    "stored_parts": "card_part",
    "accounts": "account",
    "stored_collection": "collection",
}
# Loads fill the type-line table anew; upkeep of stored lines reads them as well.
TYPE_LINE_SNAPSHOT = {"stored_type_lines": "type_line"}


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """The table's columns in order and type; columns the input lacks are NULL."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in WAREHOUSE[table].fields
    ])


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write ended well, by Spark's own marker file."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return [f.getPath().getParent().toString() for f in found or []]


def unique_name() -> str:
    """A folder name that sorts by creation time and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Named warehouse tables under ``root``, optionally over stored ``base`` tables."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._generation: dict[str, int] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def staging_path(self, purpose: str) -> str:
        return f"{self.root}/_staging/{purpose}-{unique_name()}"

    def _layers(self, table: str) -> DataFrame | None:
        schema = T.StructType(WAREHOUSE[table].fields + [
            T.StructField("gen", T.LongType()), T.StructField("seg", T.StringType())])
        written = finished_writes(self.spark, f"{self.path(table)}/gen=*/seg=*")
        if not written:
            return None
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*written)

    def generation(self, table: str) -> int:
        """The table's current generation: 0 until its first rewrite."""
        if table not in self._generation:
            layers = self._layers(table)
            latest = None if layers is None else layers.agg(F.max("gen")).first()[0]
            self._generation[table] = int(latest or 0)
        return self._generation[table]

    def read(self, table: str) -> DataFrame:
        gen = self.generation(table)
        parts = []
        if gen == 0 and table in self.base:
            parts.append(conform_table(self.spark.read.parquet(self.base[table]), table))
        layers = self._layers(table)
        if layers is not None:
            parts.append(layers.filter(F.col("gen") == gen).drop("gen", "seg"))
        if not parts:
            return self.spark.createDataFrame([], WAREHOUSE[table])
        return reduce(DataFrame.unionByName, parts)

    def _write_segment(self, table: str, rows: DataFrame, gen: int) -> DataFrame:
        path = f"{self.path(table)}/gen={gen}/seg={unique_name()}"
        conform_table(rows, table).write.parquet(path)
        return self.spark.read.schema(WAREHOUSE[table]).parquet(path)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` as a new segment; returns the written rows, read back."""
        return self._write_segment(table, rows, self.generation(table))

    create = append

    def add(self, table: str, rows: DataFrame) -> int:
        """Append ``rows`` and return their number, which is counted while they are written."""
        written = Observation()
        self.append(table, rows.observe(written, F.count(F.lit(1)).alias("rows")))
        return written.get["rows"]

    def stage(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Write ``rows`` once and read them back, pinning a lazily computed result.

        An anti join evaluated again after its own append would come back
        empty; the staged copy does not change.
        """
        path = self.staging_path(purpose)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Rewrite the whole table with ``rows`` (which may read the table itself)."""
        staged = self.stage(conform_table(rows, table), f"replace-{table}")
        gen = self.generation(table) + 1
        self._write_segment(table, staged, gen)
        self._generation[table] = gen

    @classmethod
    def from_snapshot(cls, spark: SparkSession, snapshot_folder: str, root: str,
                      game_name: str | None = None, type_lines: bool = False) -> "Warehouse":
        """A warehouse at a new ``root`` over a stored snapshot, read in place, never copied.

        Rarities and layouts, which have no snapshot, start empty; so do type lines
        unless ``type_lines`` is set. The game table gets one row with no stamp when
        ``game_name`` is given.
        """
        folder = snapshot_folder.rstrip("/")
        sources = SNAPSHOT_TABLES | (TYPE_LINE_SNAPSHOT if type_lines else {})
        wh = cls(spark, root, {table: f"{folder}/{source}.parquet" for source, table in sources.items()})
        if game_name is not None:
            wh.append("game", spark.createDataFrame([(game_name, None)], WAREHOUSE["game"]))
        return wh
