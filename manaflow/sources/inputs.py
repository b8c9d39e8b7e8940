"""The input tables of the jobs, read from a folder of Parquet files.

The card feed, landed pages and catalog are read with declared schemas; the
stored warehouse snapshot is read as it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from manaflow.schemas import BULK_CARD, CARD_PAGE, CATALOG_SET
from manaflow.sources.tables import scan_table


def card_feed(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "card_feed", BULK_CARD)


def card_pages(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "card_pages", CARD_PAGE)


def set_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "set_catalog", CATALOG_SET)


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the warehouse snapshot, e.g. ``stored_cards``."""
    return scan_table(spark, folder, name)
