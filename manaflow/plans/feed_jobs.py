"""Jobs over the bulk card feed: each reads a folder of tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from manaflow.operators import normalize as N
from manaflow.sources import inputs


def card_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.card_rows(inputs.card_feed(spark, folder))


def card_faces_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.card_faces(inputs.card_feed(spark, folder))


def faces_own_image_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.faces_own_image(inputs.card_feed(spark, folder))


def faces_shared_image_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.faces_shared_image(inputs.card_feed(spark, folder))


def card_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.card_parts(inputs.card_feed(spark, folder))


def type_tokens_root_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.type_tokens_root(inputs.card_feed(spark, folder))


def type_tokens_faces_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.type_tokens_faces(inputs.card_feed(spark, folder))


def card_type_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.card_type_tokens(inputs.card_feed(spark, folder))


def type_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.type_vocabulary(inputs.card_feed(spark, folder))


def distinct_rarities_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.distinct_rarities(inputs.card_feed(spark, folder))


def distinct_layouts_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.distinct_layouts(inputs.card_feed(spark, folder))


def distinct_set_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.distinct_set_types(inputs.card_feed(spark, folder))


def sets_from_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.sets_from_cards(inputs.card_feed(spark, folder))


def conform_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.conform_sets(inputs.card_feed(spark, folder), inputs.set_catalog(spark, folder))


def feed_duplicate_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.feed_duplicate_ids(inputs.card_feed(spark, folder))
