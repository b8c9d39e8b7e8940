"""Landed upstream files: the bulk card file and catalog responses.

Both are read with declared schemas and FAILFAST, so a mistyped field fails
the read instead of silently becoming NULL. Both JSON Lines and one large JSON
array are read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.schemas import BULK_CARD, CATALOG_ENVELOPE
from manaflow.operators.catalog import CATALOG_OUT_COLUMNS
from manaflow.sources.json_array import array_records


def _reader(spark: SparkSession, schema, json_lines: bool):
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    return reader if json_lines else reader.option("multiLine", True)


def scan_bulk_json(spark: SparkSession, paths: str | list[str],
                   json_lines: bool = False) -> DataFrame:
    """Card records from a bulk file: one JSON array (default) or JSON Lines.

    An array may have any layout and be larger than one worker; its records are
    split off in parallel first. A missing path, a damaged record or an array
    that doesn't end is an error. Fields outside the declared schema are ignored
    and absent ones are NULL.
    """
    if json_lines:
        return _reader(spark, BULK_CARD, json_lines).json(paths)
    record = F.from_json("value", BULK_CARD, {"mode": "FAILFAST"})
    return array_records(spark, paths, "set_id").select(record.alias("card")).select("card.*")


def scan_set_catalog(spark: SparkSession, paths: str | list[str],
                     json_lines: bool = False) -> DataFrame:
    """One row per set listed in landed catalog responses, repeats kept.

    Each response is an envelope ``{"object": "list", "data": [set, ...]}``.
    An envelope whose ``data`` is missing or NULL fails the job; checking it
    in the generator's own input keeps the check from being pruned away.
    """
    envelopes = _reader(spark, CATALOG_ENVELOPE, json_lines).json(paths)
    checked = F.when(F.col("data").isNull(),
                     F.raise_error(F.lit("a catalog response has no set list"))
                     ).otherwise(F.col("data"))
    return envelopes.select(F.inline(checked)).select(*CATALOG_OUT_COLUMNS)


def convert_bulk_json(spark: SparkSession, paths: str | list[str], out_path: str,
                      json_lines: bool = False, partitions: int | None = None) -> DataFrame:
    """Read a bulk card file once and write it as Parquet under ``out_path``.

    Later loads then read the Parquet copy, with column pruning and filter pushdown.
    ``partitions`` spreads the rows over that many files (default: the
    session's shuffle partitions). Returns the written records, read back.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    scan_bulk_json(spark, paths, json_lines).repartition(n).write.parquet(out_path)
    return spark.read.schema(BULK_CARD).parquet(out_path)
