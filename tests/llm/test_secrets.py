"""Secrets in texts. All credentials here are made up for the tests."""

import hashlib
import os
import random
import re
import string

from manaflow.llm.secrets import document_secrets, find_secrets, is_random, secret_spans
from manaflow.llm.token_ids import default_tokenizer

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def credentials(text: str) -> list[tuple]:
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_credentials_match_their_patterns():
    rng = random.Random(1)
    parts = ["token", "SECRET", "api_key", "apikey", "paſſword", "Password", " = ", ":", "=", '"', "'", " ", "AKIA", "é", "\U0001F600",
             "AKIAABCDEFGHIJKLMN", "0123456789abcdef", "abc", "x1", "XYZ9", "aaaa-bbbb.cc", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert [s for s in secret_spans(text, default_tokenizer()) if s[0] != "random"] == credentials(text), text


def test_random_strings_are_told_from_words_digests_and_identifiers():
    rng, path = random.Random(2), default_tokenizer()
    made_up = ["".join(rng.choices(string.ascii_letters + string.digits, k=k)) for k in range(20, 60) for _ in range(20)]
    assert sum(is_random(s, path) for s in made_up) > 0.99 * len(made_up)
    for plain in ["documents_without_repeats", "getUserAccountByIdentifier2", "550e8400-e29b-41d4-a716-446655440000", "-" * 5000 + "A1",
                  "D41D8CD98F00B204E9800998ECF8427E", "2024-01-10_2024-02-11", "max_position_embeddings_16",
                  "Donaudampfschifffahrtsgesellschaft", "HTTP_STATUS_CODE_NOT_FOUND", "a" * 100_000]:
        assert not is_random(plain, path), plain


def test_spans_of_odd_documents(spark):
    key = "q7Zp0VxK3mWb9LtR2sYd"
    texts = [None, "", f"é {key} and {key}", f"token={key}", "plain words only", "x " * 500_000 + key]
    rows = [(k, t, "s", 0) for k, t in enumerate(texts)] + [(None, key, None, 1), (2, key, None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string, start int").repartition(3)
    got = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in find_secrets(table).collect()), key=repr)
    assert got == sorted([(0, []), (1, []), (2, [("random", 2, 22), ("random", 27, 47)]), (3, [("assign", 0, 26)]), (4, []),
                          (5, [("random", 1_000_000, 1_000_020)]), (None, [("random", 0, 20)]), (2, [("random", 0, 20)])], key=repr)
    assert find_secrets(table.limit(0)).collect() == []


def test_listed_secrets_of_the_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = document_secrets(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        base = credentials(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == k for s in base) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in base).encode()).hexdigest()
        assert r.n_random == r.spans.count("random")
