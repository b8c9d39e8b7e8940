"""Mixing a corpus to target weights, with soft membership in domains.

A classifier trained on a labelled table gives every document a probability
for each domain. Documents then get rates (how often to take each) so that the
expected tokens of every domain come as near to their targets as possible, in
the least-squares sense, with no rate below zero. Projected gradient steps solve
that: a step needs only the domains' totals, one small aggregate, and changes
each document's rate by its own probabilities. Everything runs as SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.llm.staging import stage
from manaflow.sources.tables import scan_table

#: What share of all tokens each kind of document should have.
TARGET_WEIGHTS = {"good": 0.9, "poor": 0.08, "toxic": 0.02}
LABELLED_ROWS, VOCABULARY, STEPS = 20_000, 512, 20


def document_words(text: str = "text") -> Column:
    """The lower-cased words of a text, as split by white space; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), "[ \\t\\n\\r]"), lambda w: w != "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out only once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


class DomainClassifier:
    """Naive Bayes on which words of a fixed vocabulary a document has."""

    def __init__(self, domains: list[str], prior: list[float], words: list[str], weights: list[list[float]]):
        self.domains, self.prior, self.words, self.weights = domains, prior, words, weights

    def posteriors(self, words: Column) -> Column:
        """Each domain's probability, in thousandths of 1 so that equal documents are easily summed."""
        vocabulary = F.lit(self.words) if self.words else F.array().cast("array<string>")
        weights = F.array(*[F.lit(w) for w in self.weights])
        odds = F.aggregate(F.array_intersect(words, vocabulary), F.lit(self.prior),
                           lambda total, w: F.zip_with(total, F.get(weights, F.array_position(vocabulary, w) - 1),
                                                       lambda a, b: a + b)) if self.words else F.lit(self.prior)
        shares = _once(odds, lambda o: _once(F.array_max(o), lambda most: F.transform(o, lambda x: F.exp(x - most))))
        return _once(shares, lambda s: _once(F.aggregate(s, F.lit(0.0), lambda a, b: a + b),
                                             lambda total: F.transform(s, lambda x: F.round(x / total, 3))))


def fit_domains(spark: SparkSession, documents: DataFrame, labelled: DataFrame, domains: list[str],
                most_rows: int = LABELLED_ROWS, vocabulary: int = VOCABULARY) -> DomainClassifier:
    """Learn domains from up to ``most_rows`` rows of ``labelled`` (doc_id, domain).

    The rows are chosen by a hash of their id. The words kept are those that tell
    most about the domain. Rows with nulls or other domains are left out; without
    any row, every document is equally likely to be of each domain.
    """
    chosen = (labelled.select("doc_id", "domain").filter(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    rows = stage(spark, documents.join(F.broadcast(chosen), "doc_id").select(
        "domain", F.array_distinct(document_words()).alias("words")), "labelled-words")
    size = {r.domain: r.n for r in rows.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    everything = sum(size.values())
    counts = rows.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        *[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)])
    total = sum(F.col(f"n{i}") for i in range(len(domains)))
    told = sum(F.when(F.col(f"n{i}") > 0, F.col(f"n{i}") * F.log(
        F.col(f"n{i}") * everything / (total * max(1, size.get(d, 0))))).otherwise(0.0)
        for i, d in enumerate(domains))
    kept = counts.orderBy(told.desc(), "word").limit(vocabulary).collect()
    share = np.array([[(r[f"n{i}"] + 0.5) / (size.get(d, 0) + 1) for i, d in enumerate(domains)] for r in kept])
    share = share.reshape(-1, len(domains))
    prior = [math.log((size.get(d, 0) + 1) / (everything + len(domains))) for d in domains]
    return DomainClassifier(domains, (prior + np.log1p(-share).sum(axis=0)).tolist(), [r.word for r in kept],
                            (np.log(share) - np.log1p(-share)).tolist())


def rate_of(posteriors: Column, steps: list[list[float]]) -> Column:
    """The rate that the gradient ``steps`` so far lead to, from 1 and never below 0."""
    if not steps:
        return F.lit(1.0)
    return _once(posteriors, lambda own: F.aggregate(F.lit(steps), F.lit(1.0), lambda rate, step: F.greatest(
        F.lit(0.0), rate - F.aggregate(F.zip_with(own, step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b))))


def fit_rates(totals: DataFrame, targets: list[float], steps: int = STEPS) -> list[list[float]]:
    """Gradient steps towards ``targets`` (shares of all tokens), from ``totals`` (posteriors, tokens).

    Each gradient is scaled by the inverse of the domains' overlap, so that one step
    would do if no rate reached zero.
    """
    size = len(targets)
    tokens = F.col("tokens").cast("double")
    shares = [F.get("posteriors", F.lit(i)) for i in range(size)]
    row = totals.agg(F.sum(tokens), *[F.sum(tokens * a * b) for a in shares for b in shares]).first()
    if not row[0]:
        return []
    scale = np.linalg.pinv(np.array(row[1:]).reshape(size, size) / row[0], rcond=1e-6)
    out: list[list[float]] = []
    for _ in range(steps):
        taken = totals.select("posteriors", (rate_of(F.col("posteriors"), out) * tokens).alias("taken"))
        gap = np.array(taken.agg(*[F.sum(F.col("taken") * p) for p in shares]).first()) / row[0] - targets
        if np.abs(gap).max() < 1e-4:
            break
        out.append((scale @ gap).tolist())
    return out


def mix_documents(spark: SparkSession, documents: DataFrame, labelled: DataFrame,
                  weights: dict[str, float] = TARGET_WEIGHTS) -> DataFrame:
    """``documents`` with tokens, posteriors (in the order of ``weights``), rate and copies.

    The expected number of tokens stays as it is. ``copies`` is the rate rounded up or
    down by a hash of id and text, so that it is right on average and the same in each run.
    A null or empty text has no tokens, and its rate follows from the domains' shares
    alone. Repeated rows get the same rate; columns of these four names are replaced.
    """
    domains, share = list(weights), np.array(list(weights.values())) / sum(weights.values())
    model = fit_domains(spark, documents, labelled, domains)
    judged = documents.withColumn("_words", document_words()).select(
        *[c for c in documents.columns if c not in ("tokens", "posteriors", "rate", "copies")],
        F.size("_words").cast("long").alias("tokens"), model.posteriors(F.col("_words")).alias("posteriors"))
    judged = stage(spark, judged, "judged-documents")
    totals = stage(spark, judged.groupBy("posteriors").agg(F.sum("tokens").alias("tokens")), "domain-totals")
    rate = rate_of(F.col("posteriors"), fit_rates(totals, share.tolist()))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    return judged.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def quality_domains(labels: DataFrame) -> DataFrame:
    """The labelled documents as toxic, else good or poor."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good")
                         .when(F.col("quality") == 0, "poor").alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document, so that good text makes up nine tenths."""
    mixed = mix_documents(spark, scan_table(spark, folder, "documents"),
                          quality_domains(scan_table(spark, folder, "labels")))
    return mixed.select("doc_id", "source", "tokens", "posteriors", "rate", "copies")
