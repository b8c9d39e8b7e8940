"""Jobs that check the stored warehouse and diff it against the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from manaflow.operators import quality as Q
from manaflow.sources import inputs


def dangling_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    s = lambda name: inputs.stored(spark, folder, name)
    return Q.dangling_keys(s("stored_sets"), s("stored_set_types"), s("stored_cards"),
                           s("stored_faces"), s("stored_parts"))


def duplicate_source_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_source_ids(inputs.stored(spark, folder, "stored_cards"),
                                  inputs.stored(spark, folder, "stored_sets"))


def stored_parts_by_source_id_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stored_parts_by_source_id(inputs.stored(spark, folder, "stored_parts"),
                                       inputs.stored(spark, folder, "stored_cards"))


def unmatched_part_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unmatched_part_rows(inputs.card_feed(spark, folder),
                                 inputs.stored(spark, folder, "stored_parts"),
                                 inputs.stored(spark, folder, "stored_cards"))


def incomplete_card_faces_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.incomplete_card_faces(inputs.card_feed(spark, folder),
                                   inputs.stored(spark, folder, "stored_cards"),
                                   inputs.stored(spark, folder, "stored_faces"))


def resolve_type_line_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.resolve_type_line_keys(inputs.card_feed(spark, folder),
                                    inputs.stored(spark, folder, "stored_cards"),
                                    inputs.stored(spark, folder, "stored_card_types"))


def type_line_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.type_line_drift(inputs.card_feed(spark, folder),
                             inputs.stored(spark, folder, "stored_cards"),
                             inputs.stored(spark, folder, "stored_type_lines"),
                             inputs.stored(spark, folder, "stored_card_types"))


def card_type_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.card_type_usage(inputs.card_feed(spark, folder),
                             inputs.stored(spark, folder, "stored_card_types"))
