"""Secrets in texts: credentials by their form, and random strings by how many tokens they take.

A vocabulary learned from ordinary text holds words and parts of words, so a
word takes few tokens for its length and a random string takes many. Strings of
few characters a token are reported next to those that look like credentials.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.llm.staging import chunks
from manaflow.llm.token_ids import default_tokenizer, token_ids
from manaflow.sources.tables import scan_table

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Part of every name that ``ASSIGN`` looks for; most texts have none of them.
NAMES = ("passw", "secret", "token", "api")
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]+")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX, LEAST_RANDOM = 12, 18, 16, 20

#: Every span but an assignment lies within such a run.
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{min(LEAST_ACCESS, LEAST_HEX, LEAST_RANDOM)},}}")
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{LEAST_RANDOM},}}={{0,2}}")
#: Hexadecimal digests by their usual lengths: MD5, SHA-1, and SHA-2 of 224 to 512 bits.
DIGEST = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})")
WORD = r"(?>[A-Z]?[a-z]+|[A-Z]+)"
#: UUIDs, numbers and dates, and words of one case (or with a capital), joined or alone.
IDENTIFIER = re.compile(rf"(?i:[0-9a-f]{{8}}(?:-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}})|[0-9+/_=-]+|{WORD}?(?:[+/_=-]++{WORD}?+)*+")
#: Most characters a token of a random string. Random letters and digits have about 1.4, hexadecimal
#: digits 1.7, and joined words of any kind over 2.
RANDOM_RATIO = 1.9
#: A longer string is encoded in pieces of this length.
PIECE = 1024

SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def is_random(string: str, tokenizer: str) -> bool:
    """Whether the string has few characters a token and is neither a digest nor an identifier."""
    if DIGEST.fullmatch(string) or IDENTIFIER.fullmatch(string):
        return False
    encode = token_ids(tokenizer).encoding.encode_ordinary
    return len(string) <= RANDOM_RATIO * sum(len(encode(string[k:k + PIECE])) for k in range(0, len(string), PIECE))


def secret_spans(text: str, tokenizer: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in code points, by start and then by kind.

    A random string is left out where it overlaps a credential.
    """
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    runs = [m.span() for m in RUN.finditer(text)]
    for kind, pattern, least in (("access", ACCESS, LEAST_ACCESS), ("hex", HEX, LEAST_HEX)):
        spans += [(kind, *m.span()) for run in runs for m in pattern.finditer(text, *run) if len(m[0]) >= least]
    known = sorted(span[1:] for span in spans)
    at = 0
    for run in runs:
        for m in CANDIDATE.finditer(text, *run):
            while at < len(known) and known[at][1] <= m.start():
                at += 1
            if (at == len(known) or known[at][0] >= m.end()) and is_random(m[0], tokenizer):
                spans.append(("random", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of every document's secrets.

    Kinds are ``assign`` (a value given to a name like password or token),
    ``access`` (access key ids), ``hex`` (long hexadecimal strings) and ``random``.
    Texts are judged whole. A null text is empty and has no spans; repeated and
    null ids give a row each; other columns are ignored. ``tokenizer`` is the path
    of a byte-level rank file.
    """
    path = tokenizer or default_tokenizer()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t, path)] if t else []
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, SPANS)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, spans {SPANS_DDL}")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document has, and where."""
    def number(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return find_secrets(scan_table(spark, folder, "documents")).select(
        "doc_id", *(number(kind) for kind in KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
