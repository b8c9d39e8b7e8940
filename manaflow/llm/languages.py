"""Telling a text's language with character models, one for each language.

Each language has an interpolated Kneser-Ney model of four characters, learned
from labelled documents. All models share sorted arrays of hashed character
sequences, with a column of log probabilities for each language, so that one
search for a position gives every language's cost. The language of the lowest
cost per character is chosen. How far costs of true texts spread is measured on
labelled documents put aside in training; a text outside that range is rejected.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.llm.grams import BASE, TEXT_BYTES, mix
from manaflow.llm.staging import chunks, stage
from manaflow.sources.tables import scan_table

ORDER, DISCOUNT = 4, 0.75
#: Labelled documents that each language's model is learned from, at most.
DOCUMENTS_PER_LANGUAGE = 800
UNKNOWN = "und"
PAD = "\x01"
#: What a character costs that no language has: about 1 in 100,000.
UNSEEN_COST = 11.5
#: A score below this is a rejection.
LEAST_SCORE = 0.5


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters of all texts, with one space for anything between, and each one's text.

    Every text starts with three pad characters, whose value is 1.
    """
    pad = PAD * (ORDER - 1)
    joined = pad + pad.join(t.replace(PAD, " ").lower() for t in texts)
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    start, letter = code == 1, _letters()[code]
    keep = start | letter
    keep[1:] |= letter[:-1]
    code = np.where(letter | start, code, np.uint32(32))[keep]
    text = (np.cumsum(start[keep]) - 1) // (ORDER - 1)
    return code, text


def _hashes(code: np.ndarray, order: int) -> np.ndarray:
    """For each position, the hash of the ``order`` characters that end there."""
    total = np.full(len(code), order, np.uint64)
    for j in range(order):
        total[j:] += code[:len(code) - j] * np.uint64(pow(BASE, 2 * j + 1, 1 << 64))
    return mix(total)


class Level(NamedTuple):
    """One order of a model: sorted sequences with their costs, contexts with what backing off costs.

    ``context`` and ``shorter`` are each sequence's hash without its last and its first character.
    """

    grams: np.ndarray
    context: np.ndarray
    shorter: np.ndarray
    cost: np.ndarray
    contexts: np.ndarray
    back: np.ndarray


def _find(held: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted hash is in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
    return at, held[at] == wanted


def kneser_ney(texts: list[str]) -> list[Level]:
    """The interpolated model of one language, by order; costs are negative logarithms."""
    code = characters(texts)[0].astype(np.uint64)
    at = np.flatnonzero(code != 1)
    seen = [np.unique(_hashes(code, n)[at], return_index=True, return_counts=True) for n in range(1, ORDER + 1)]
    shorter = [np.zeros(len(seen[0][0]), np.uint64)] + [
        _hashes(code, n)[at[first]] for n, (_, first, _) in enumerate(seen[1:], 1)]
    out: list[Level] = []
    for n, (gram, first, count) in enumerate(seen, 1):
        context = _hashes(code, n - 1)[at[first] - 1]
        if n < ORDER:  # how many different characters stand before the sequence
            longer, ways = np.unique(shorter[n], return_counts=True)
            count = ways[np.searchsorted(longer, gram)]
        contexts, of = np.unique(context, return_inverse=True)
        total = np.bincount(of, count)
        back = DISCOUNT * np.bincount(of) / total
        lower = np.exp(-out[-1].cost[_find(out[-1].grams, shorter[n - 1])[0]]) if out else 1 / (len(gram) + 1)
        cost = -np.log((count - DISCOUNT) / total[of] + back[of] * lower)
        out.append(Level(gram, context, shorter[n - 1], cost, contexts, -np.log(back)))
    return out


class LanguageModels:
    """All languages' models side by side, with a column of costs for each language."""

    def __init__(self, models: dict[str, list[Level]]):
        self.languages = sorted(models)
        self.levels: list[Level] = []
        self.mean, self.limit = np.zeros(len(models)), np.full(len(models), np.inf)
        for n in range(ORDER):
            own = [models[name][n] for name in self.languages]
            grams, first = np.unique(np.concatenate([m.grams for m in own]), return_index=True)
            context, shorter = (np.concatenate([m[k] for m in own])[first] for k in (1, 2))
            contexts = np.unique(np.concatenate([m.contexts for m in own]))
            cost = np.full((len(grams), len(own)), np.nan, np.float32)
            back = np.zeros((len(contexts), len(own)), np.float32)
            for k, m in enumerate(own):
                cost[np.searchsorted(grams, m.grams), k] = m.cost
                back[np.searchsorted(contexts, m.contexts), k] = m.back
            lower = back[np.searchsorted(contexts, context)] + self._lower(n, shorter)
            self.levels.append(Level(grams, context, shorter, np.where(np.isnan(cost), lower, cost), contexts, back))

    def _lower(self, n: int, shorter: np.ndarray) -> np.ndarray:
        if not n:
            return np.full((len(shorter), len(self.languages)), UNSEEN_COST, np.float32)
        return self.levels[n - 1].cost[np.searchsorted(self.levels[n - 1].grams, shorter)]

    def _costs(self, code: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """What the characters at ``at`` cost after the ``n - 1`` before them."""
        if not n:
            return np.full((len(at), len(self.languages)), UNSEEN_COST, np.float32)
        level = self.levels[n - 1]
        where, known = _find(level.grams, _hashes(code, n)[at])
        out = level.cost[where]
        new = np.flatnonzero(~known)
        if len(new):
            context, held = _find(level.contexts, _hashes(code, n - 1)[at[new] - 1])
            out[new] = self._costs(code, at[new], n - 1) + np.where(held[:, None], level.back[context], 0)
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's cost per character for each language, and its number of letters."""
        code, text = characters(texts)
        code = code.astype(np.uint64)
        at = np.flatnonzero(code != 1)
        if not len(at):
            return np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), int)
        bounds = np.searchsorted(text[at], np.arange(len(texts) + 1))
        total = np.zeros((len(at) + 1, len(self.languages)))
        np.cumsum(self._costs(code, at, ORDER), axis=0, out=total[1:])
        size = np.maximum(np.diff(bounds), 1)[:, None]
        letters = np.bincount(text[at], code[at] != 32, len(texts)).astype(int)
        return (total[bounds[1:]] - total[bounds[:-1]]) / size, letters

    def calibrate(self, language: np.ndarray, entropy: np.ndarray, letters: np.ndarray) -> None:
        """Learn what true texts of each language cost, and how far above that they may be."""
        for k in range(len(self.languages)):
            own = language == k
            if own.any():
                self.mean[k] = np.median(entropy[own])
                self.limit[k] = 4 * max(1.0, np.quantile(_excess(entropy[own] - self.mean[k], letters[own]), 0.99))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language and a score: 1 for usual costs, 0.5 where rejection starts, down to 0."""
        entropy, letters = self.entropies(texts)
        best = entropy.argmin(axis=1)
        above = _excess(entropy[np.arange(len(best)), best] - self.mean[best], letters)
        score = np.where(letters > 0, np.clip(1 - 0.5 * above / self.limit[best], 0, 1), 0.0)
        return [self.languages[k] if n else UNKNOWN for k, n in zip(best, letters)], score


def _excess(above: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Cost above the usual, in terms of how much it varies between texts of that length."""
    return np.maximum(above, 0) / (0.05 + 1 / np.sqrt(np.maximum(letters, 1)))


def lowest_hashes(hashes: DataFrame, most: int) -> DataFrame:
    """The ``most`` lowest of each language's different ``hashes`` (lang, hash), numbered from 1 as ``nth``.

    Hashes are first counted by their leading zeros, so that only about twice as many as
    wanted are put in order by one task, however many a language has.
    """
    above_lowest = F.shiftrightunsigned(F.col("hash").bitwiseXOR(F.lit(-(1 << 63)).cast("long")), 1)
    sized = hashes.withColumn("bits", F.length(F.bin(above_lowest)))
    fewer = F.sum("count").over(Window.partitionBy("lang").orderBy("bits")) - F.col("count")
    enough = sized.groupBy("lang", "bits").count().withColumn("fewer", fewer).filter(F.col("fewer") < most).groupBy(
        "lang").agg(F.max("bits").alias("enough"))
    return sized.join(F.broadcast(enough), "lang").filter("bits <= enough").select("lang", "hash", F.row_number().over(
        Window.partitionBy("lang").orderBy("hash")).alias("nth")).filter(F.col("nth") <= most)


def fit_languages(spark: SparkSession, labelled: DataFrame, most: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModels:
    """Learn from up to ``most`` different texts of ``labelled`` (text, lang) for each language.

    They are chosen by a hash of the text. A fifth of them sets the limits of rejection.
    """
    rows = labelled.filter(F.col("text").rlike("\\p{L}") & F.col("lang").isNotNull()).select(
        "lang", "text", F.xxhash64("text").alias("hash"))
    # Copies are dropped by their hashes, so that only the chosen texts are moved.
    first = lowest_hashes(stage(spark, rows.select("lang", "hash").distinct(), "labelled-hashes"), most)
    chosen = stage(spark, rows.join(F.broadcast(first), ["lang", "hash"]).select("lang", "text", "nth").distinct(),
                   "labelled-texts")

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": rows["lang"][:1], "model": [pickle.dumps(kneser_ney(rows["text"].tolist()))]})

    trained = chosen.filter("nth % 5 != 0 OR nth = 1").groupBy("lang").applyInPandas(train, "lang string, model binary")
    models = LanguageModels({r.lang: pickle.loads(r.model) for r in trained.collect()})
    shared = spark.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", TEXT_BYTES):
            entropy, letters = shared.value.entropies(batch.column("text").to_pylist())
            own = np.array([shared.value.languages.index(x) for x in batch.column("lang").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(entropy[np.arange(len(own)), own]), pa.array(letters)],
                ["own", "entropy", "letters"])

    aside = chosen.filter("nth % 5 = 0").select("lang", "text").mapInArrow(
        measure, "own long, entropy double, letters long").collect()
    if aside:
        models.calibrate(*(np.array(c) for c in zip(*aside)))
    return models


def identify_languages(spark: SparkSession, documents: DataFrame, labelled: DataFrame,
                       most: int = DOCUMENTS_PER_LANGUAGE) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``accepted``, judged by their whole texts alone.

    ``labelled`` (text, lang) is what the languages are learned from. A text that is null or
    has no letter is ``und`` with score 0; so is every text if no row is labelled. Other texts get
    the nearest language even if they are rejected (score below 0.5). Equal texts get equal
    results. Columns of these three names are replaced.
    """
    kept = documents.drop("lang_pred", "score", "accepted")
    if labelled.filter(F.col("text").rlike("\\p{L}") & F.col("lang").isNotNull()).isEmpty():
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})
    models = spark.sparkContext.broadcast(fit_languages(spark, labelled, most))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", TEXT_BYTES):
            language, score = models.value.predict([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(language), pa.array(score), pa.array(score >= LEAST_SCORE)],
                [*batch.schema.names, "lang_pred", "score", "accepted"])

    extra = "lang_pred string, score double, accepted boolean"
    return kept.mapInArrow(judge, T.StructType(kept.schema.fields + T.StructType.fromDDL(extra).fields))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, with a quarter of the documents held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = scan_table(spark, folder, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return identify_languages(spark, documents.select("doc_id", "held_out", "text"),
                              documents.filter("NOT held_out").select("text", "lang")).drop("text")
