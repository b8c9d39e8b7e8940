"""One large JSON array read by many tasks, whatever its layout.

The file is read as text that is cut after each ``"key"`` of a field that every
record has, so that each row is about a record long and begins outside a string.
How deeply nested a split of the file begins follows from the brackets of the
splits before it, which are counted first. Then each task puts together the
records within its splits. What goes on beyond a split is joined afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.session import written

TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[{}\[\]]', re.DOTALL)
BETWEEN = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")
#: What a task makes of a split: whole records, or the parts of one that begins or goes on there.
PART = "file string, split long, begins boolean, whole boolean, value string"


def _split_depths(rows: DataFrame, cut: str) -> dict[tuple[str, int], int]:
    """How many brackets are open where each split of each file begins; one entry for a split."""
    outside = F.regexp_replace(F.regexp_replace(F.concat("value", F.lit(cut)), r"(?s)\\.", ""), '"[^"]*"', "")
    opened = F.length(F.regexp_replace(outside, r"[^{\[]", "")) - F.length(F.regexp_replace(outside, r"[^}\]]", ""))
    depths = {}
    found = rows.groupBy("file", "split").agg(F.sum(opened).alias("opened")).collect()
    for file, splits in groupby(sorted(map(tuple, found)), key=lambda r: r[0]):
        _, starts, changes = zip(*splits)
        *before, end = accumulate(changes, initial=0)
        if end != 0:
            raise ValueError(f"{file} is not a whole JSON array")
        depths |= {(file, start): depth for start, depth in zip(starts, before)}
    return depths


def _records(rows: Iterator[str], depth: int, cut: str) -> Iterator[tuple[bool, bool, str]]:
    """(begins here, is whole, text) of each record or part of one, from a split's rows."""
    parts, begins = [], depth < 2
    for row in rows:
        text = row + cut
        start, gap = (0, None) if depth > 1 else (None, 0)
        for token in TOKEN.finditer(text):
            sign = token[0]
            if depth == 1 and sign != "]" and sign != "{" or depth == 0 and sign not in ("[", cut):
                raise ValueError(f"not a record in the JSON array: {token[0][:100]}")
            if depth < 2:
                between = text[gap:token.start()]
                if between.strip(" \t\r\n") and not (sign == "{" and BETWEEN.fullmatch(between)):
                    raise ValueError(f"not a record in the JSON array: {between[:100]}")
                start = token.start()
            if sign in "{[":
                depth += 1
            elif sign in "}]":
                depth -= 1
                if depth == 1:
                    yield begins, begins, "".join(parts) + text[start:token.end()]
                    parts, begins = [], True
            if depth < 2:
                start, gap = None, token.end()
        if depth > 1:
            parts.append(text[start:])
    if parts:
        yield begins, False, "".join(parts)


def array_records(spark: SparkSession, paths: str | list[str], key: str) -> DataFrame:
    """The text of each record (``value``) of files that hold one JSON array of objects each.

    ``key`` is a field that records have once each, such as an id; the records are right
    without it, but rows and tasks then get larger. An array that doesn't end, or holds anything but
    objects, fails the job. An empty array or file gives no rows.
    """
    cut = f'"{key}"'
    rows = spark.read.text(paths, lineSep=cut).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    depths = _split_depths(rows, cut)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("file", "split", "value"))))
        for split, own in groupby(lines, key=lambda r: r[:2]):
            held, size = [], 0
            for record in _records((r[2] for r in own), depths[split], cut):
                held.append((*split, *record))
                size += len(record[2])
                if size > 1 << 22:
                    yield _batch(held)
                    held, size = [], 0
            if held:
                yield _batch(held)

    parts = written(rows.mapInArrow(assemble, PART), "json-records")
    # Two parts for each split at most, so that a file's parts are few.
    cuts = parts.filter("NOT whole").selectExpr(
        "file", "split", "begins", "value",
        "sum(int(begins)) OVER (PARTITION BY file ORDER BY split, begins) AS record")
    joined = cuts.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("split", "begins", "value"))).alias("parts"))
    return parts.filter("whole").select("value").unionByName(joined.select(F.array_join("parts.value", "").alias("value")))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["file", "split", "begins", "whole", "value"])
