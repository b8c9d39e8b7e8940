"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns them with the
same columns; the last returns where every piece goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.llm.languages import identify_languages
from manaflow.llm.length_packing import pack_documents
from manaflow.llm.mixing import mix_documents, quality_domains
from manaflow.llm.near_duplicates import keep_one_of_each
from manaflow.llm.repeated_passages import remove_repeats
from manaflow.llm.staging import stage_result
from manaflow.sources.tables import scan_table


def _apart(docs: DataFrame, *read: str) -> DataFrame:
    """``docs`` whose columns but the ones ``read`` have names that no stage uses."""
    return docs.withColumnsRenamed({c: f"own_{k}" for k, c in enumerate(docs.columns) if c not in read})


def _together(rows: DataFrame, docs: DataFrame, *read: str) -> DataFrame:
    """The columns of ``docs`` under their own names."""
    return rows.select(*(c if c in read else F.col(f"own_{k}").alias(c) for k, c in enumerate(docs.columns)))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like one of the labelled languages; the others go."""
    judged = identify_languages(spark, _apart(docs, "text"), docs.select("text", "lang"))
    return _together(judged.filter("accepted"), docs, "text")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(spark, docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without what earlier documents have too; a document with nothing of its own goes."""
    read = ("doc_id", "text", "n_chars")
    left = remove_repeats(spark, _apart(docs, *read)).filter("n_removed < n_bytes OR n_bytes = 0")
    return _together(left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)), docs, *read)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its kind is wanted, which can be never or several times."""
    read = ("doc_id", "text")
    mixed = mix_documents(spark, _apart(docs, *read), quality_domains(scan_table(spark, folder, "labels")))
    return _together(mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs, *read)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return pack_documents(spark, docs)


STAGES = [
    ("languages", known_languages),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("mixing", mixed_to_targets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``, each one's result written before the next reads it.

    What a stage has read or written for itself is removed once its result is written.
    """
    def after(stages: list) -> DataFrame:
        if not stages:
            return scan_table(spark, folder, "documents")
        *earlier, (name, apply) = stages
        return stage_result(spark, lambda: apply(spark, after(earlier), folder), name.replace(" ", "-"))
    return after(STAGES)
