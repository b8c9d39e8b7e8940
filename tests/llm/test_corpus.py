"""Corpus operators against plain re-computations on small, odd rows made up for the tests."""

import glob
import hashlib
import os
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from manaflow.llm import (fingerprints, languages, length_packing, mixing, near_duplicates, packed_matrices,
                          repeated_passages, token_ids, url_rules, vector_search, web_archive)
from manaflow.llm.staging import stage
from manaflow.llm.token_ids import TokenIds, default_tokenizer
from manaflow.session import checkpoint_root

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdeilmnorstu"), rng.integers(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 400)
    words = base.split()
    near = " ".join(words[:200] + ["other"] + words[201:])
    chain = " ".join(near.split()[:380] + [prose(2, 20)])
    texts = [base, base, near, chain, None, "", "   \n ", "Ab c", "aB c", "zu " * 300, prose(3, 900),
             prose(4, 60) + "\n" + base[300:900], "é" * 150 + " " + prose(5, 30), "\U0001F600" * 60, prose(6, 8000)]
    out = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return [*out, out[2], (None, base, None, None, 1), (3, "same id, other text", "en", None, 19)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def test_repeated_passages_match_a_scan_of_all_strings(spark, documents, rows):
    unique = {(r[0], r[1]) for r in rows}
    seen, expected = set(), {}
    for i, text in sorted(unique, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i, text] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]),
                             hashlib.sha256(kept).hexdigest())
    done = repeated_passages.remove_repeats(spark, documents.withColumn("before", F.col("text"))).collect()
    assert len(done) == len(rows)
    for r in done:
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == expected[r.doc_id, r.before]


def test_only_long_common_passages_are_compared():
    # Made-up random letters: the texts share 60 bytes, or 100.
    rng = np.random.default_rng(5)
    own = rng.integers(97, 123, 900).astype(np.uint8)
    for length, compared in ((60, False), (100, True)):
        data = own.copy()
        data[600:600 + length] = data[200:200 + length]
        found = repeated_passages.segments(data, np.array([0, 450, 900]), np.arange(2), np.zeros(2, np.int32))
        assert len(set(found["run"])) < len(found)
        assert repeated_passages.may_match(found).any() == compared
        packed = pa.chunked_array([pa.array([repeated_passages.pack_columns(found)], pa.binary())])
        assert (repeated_passages.unpack_columns(packed) == found).all()


def test_texts_are_moved_once_to_find_and_cut_repeats(spark):
    # Made-up texts that have a passage in common, too many to be sent to every task.
    passage = prose(7, 40)
    texts = spark.createDataFrame([(k, f"{k} {passage} {k * k}") for k in range(40)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        done = repeated_passages.remove_repeats(spark, texts)
        assert done.filter("n_removed > 0").count() == 39
        done.collect()
        plan = done._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = [line for line in plan.split("Initial Plan")[0].splitlines() if "REPARTITION_BY_COL" in line]
    assert sorted("ReusedExchange" in line for line in moved) == [False, True]


def test_runs_are_compared_in_slices_of_limited_text(monkeypatch):
    monkeypatch.setattr(repeated_passages, "TEXT_BYTES", 10)
    run, size = np.array([1, 1, 2, 3, 3, 3, 4, 5]), np.array([3, 3, 4, 9, 9, 9, 2, 2])
    assert repeated_passages._run_slices(run, size) == [(0, 3), (3, 6), (6, 8)]


def test_removing_near_duplicates_keeps_none_of_its_working_folders(spark):
    # Made-up texts, of which two are copies.
    texts = spark.createDataFrame([(k, prose(k // 2 if k < 2 else k, 30), "own") for k in range(6)], "doc_id long, text string, x string")
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/manaflow/*"))
    left = near_duplicates.keep_one_of_each(spark, texts)
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3, 4, 5]
    made = {os.path.basename(f).rsplit("-", 1)[0] for f in set(glob.glob(f"{root}/manaflow/*")) - before}
    assert made <= {"first-of-groups", "key-bitmap"}


def test_only_near_duplicates_leave_their_place_when_they_are_removed(spark):
    # Made-up texts in four partitions of ten, too many to be sent to every task; the last is a copy of the first.
    own = F.col("id") % 39
    texts = spark.range(0, 40, 1, 4).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", *(F.concat(F.lit(c), own) for c in "abcdefgh")).alias("text"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = near_duplicates.keep_one_of_each(spark, texts).select("doc_id", F.spark_partition_id().alias("place")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(map(tuple, left)) == [(k, k // 10) for k in range(39)]


def test_compared_texts_are_removed_once_their_distances_are_known(spark):
    words = " ".join(f"w{k}" for k in range(60))
    texts = spark.createDataFrame([(k, f"{words} x{k}") for k in range(6)], "doc_id long, text string")
    held = f"{checkpoint_root(spark).removeprefix('file:')}/manaflow/pair-texts-*"
    before = set(glob.glob(held))
    found = near_duplicates.near_duplicates(spark, texts)
    assert set(glob.glob(held)) <= before
    assert {r.component_id for r in found.collect()} == {0}


def test_longest_previous_factors_match_a_search():
    rng = np.random.default_rng(9)
    for size, letters in ((0, 2), (8, 1), (300, 1), (300, 2), (700, 3)):
        data = rng.integers(97, 97 + letters, size).astype(np.uint8)
        starts = (np.arange(size) <= size - 9) & (rng.random(size) < 0.8)
        text, marked = data.tobytes(), np.flatnonzero(starts)
        expected = [k for k in marked if any(text[j:j + 9] == text[k:k + 9] for j in marked if j < k)]
        position, longest = repeated_passages.longest_previous(data, starts, 9)
        assert sorted(position[longest == 9]) == expected and set(longest) <= {0, 9}
        before = [max((j for j in range(k) if data[j] < data[k]), default=-1) for k in range(size)]
        assert repeated_passages.previous_smaller(data).tolist() == before


def test_near_duplicates_match_all_pairs(spark, rows):
    # x and y share exactly 0.8; z, with the smallest id, takes y into its cell and is too far from x.
    for k in range(100, 130, 3):
        passage, more = prose(k, 28), prose(k + 1, 6)
        x, y, z = f"{passage} {prose(k + 2, 1)}", f"{passage} {more.rsplit(' ', 1)[0]}", f"{passage} {more}"
        rows = [*rows, *((k + n, text, "en", None, len(text)) for n, text in enumerate((z, x, y)))]
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = sorted(((r[0], len(s), min((x[0] for x, g in zip(rows, group) if g == group[i] and x[0] is not None),
                                          default=None) if s else r[0])
                       for i, (r, s) in enumerate(zip(rows, sets))), key=repr)
    got = near_duplicates.near_duplicates(spark, documents).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect()), key=repr) == expected


def test_sequences_of_many_documents_come_last(spark):
    often = F.xxhash64("id") > 3 << 61
    table = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(
        F.when(often, F.lit("one two three four five")).otherwise(F.concat_ws("-", F.lit("x"), "id")),
        *(F.concat(F.lit(f" {c}"), "id") for c in "abcd")).alias("text"))
    shared = near_duplicates._named(near_duplicates.word_sets(pa.array(["one two three four five"]))[0]).tobytes()
    rarest = near_duplicates._points(spark, table.repartition(4)).filter("n = 5").select("rarest").toArrow()
    assert len(rarest) > 5_000
    size = len(shared)
    assert all(len(r) == 2 * size for r in rarest.column(0).to_pylist())
    assert not any(shared in (r[:size], r[size:]) for r in rarest.column(0).to_pylist())


def test_archive_round_trip_and_single_record(spark, tmp_path):
    big = "<p>" + "x" * 200 + "</p>"
    pages = [(5, "http://a/ü b", big), (2, "http://b/", big), (7, None, big), (1, "u", None), (3, "u", "short"),
             (4, "u", "short"), (6, "u", prose(7, 60_000))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archive(spark, table, f"{tmp_path}/a")
    got = {r.page_id: r for r in web_archive.read_archive(spark, f"{tmp_path}/a", payloads=True).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        first = 2 if html == big and i != 2 else None
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].refers_to, got[i].record_type) == (first, "revisit" if first else "response")
        assert got[i].payload == (None if first else data)
    with open(got[6].bundle.removeprefix("file:"), "rb") as f:
        assert web_archive.read_record(f.read(), 6)["payload"] == pages[-1][2].encode()
    web_archive.write_archive(spark, table.limit(0), f"{tmp_path}/none")
    assert web_archive.read_archive(spark, f"{tmp_path}/none").count() == 0


def test_url_verdicts_match_sql_and_nested_rules(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{os.path.join(data_dir, 'sf0.001')}/pages.parquet'")
    got = url_rules.page_url_verdicts(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(con.execute(url_rules.URL_VERDICTS_SQL).fetchall(), key=repr)
    urls = ["http://x.a.com/p/q", "http://a.com/", "http://ba.com/p/", "HTTP://A.COM?x=/p/", "no scheme", None, "http://z.com/"]
    rules = spark.createDataFrame([("com", "/", "block"), ("a.com", "/p/", "allow"), ("a.com", "/", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.rule for r in url_rules.judge_urls(spark, pages, rules).collect()}
    assert got == {0: "a.com/p/", 1: "a.com/", 2: "com/", 3: None, 4: None, 5: None, 6: "com/"}


def test_token_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = TokenIds(default_tokenizer())
    for text in ["", " ", "a  b ", " \n x", "it's　 don't", "\x1c a \x85 b", "x <|endoftext|> y", "\n\n  é\U0001F600", prose(8, 500)]:
        assert list(np.frombuffer(own(text), "<u4")) == whole.encode(text, add_special_tokens=False).ids


def test_common_pieces_are_encoded_once_and_rare_ones_dropped(monkeypatch):
    monkeypatch.setattr(token_ids, "KEPT_PIECES", 50)
    encode = TokenIds(default_tokenizer())
    encoded = []
    encode.later.encode = lambda piece: encoded.append(piece) or encode.piece(piece)
    for k in range(500):
        assert encode(f"a common w{k}") == encode.piece(f"a common w{k}")
    assert encoded.count(" common") == 1 and len(encoded) == 501
    assert len(encode.later) + len(encode.later.earlier) <= 100


def test_packings_hold_every_token_once(spark, documents, rows):
    encode = TokenIds(default_tokenizer())
    wanted = sorted(encode(r[1] or "") + bytes(4) for r in rows)
    packed = length_packing.pack_documents(spark, documents, capacity=256).toPandas()
    assert packed.length.sum() == sum(map(len, wanted)) // 4
    for _, one in packed.sort_values("offset").groupby("sequence_id"):
        assert (one.offset == one.length.cumsum() - one.length).all() and one.length.sum() <= 256
    assert packed.sequence_id.nunique() <= packed.length.sum() / 256 * 1.05 + 1
    matrices = packed_matrices.pack_matrices(documents.filter("doc_id != 3 AND doc_id != 2"), capacity=256).collect()
    pieces = {}
    for m in matrices:
        ids, positions = np.frombuffer(m.input_ids, "<u2"), np.frombuffer(m.position_ids, "<u2")
        assert len(ids) == 256 and m.cu_seqlens[-1] == m.n_tokens
        for doc_id, start, a, b in zip(m.doc_ids, m.doc_starts, m.cu_seqlens, m.cu_seqlens[1:]):
            assert list(positions[a:b]) == list(range(b - a))
            pieces.setdefault(doc_id, {})[start] = ids[a:b]
    for r in rows[4:15]:
        joined = np.concatenate([pieces[r[0]][s] for s in sorted(pieces[r[0]])])
        assert joined.astype("<u4").tobytes() == encode(r[1] or "") + bytes(4)


def test_plan_uses_every_length_as_often_as_counted():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 2049, 5000)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan, used = length_packing.plan_sequences(counts, rounds=50), {}
    for times, configuration in plan:
        assert sum(n * k for n, k in configuration.items()) <= 2048
        for n, k in configuration.items():
            used[n] = used.get(n, 0) + times * k
    assert used == counts
    assert len(packed_matrices.best_fit_decreasing(lengths, 2048)) >= lengths.sum() / 2048


def test_best_fit_takes_the_fullest_sequence_with_room():
    lengths, expected = np.random.default_rng(4).integers(1, 101, 400), []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [s for s in expected if sum(s) + length <= 100]
        if fitting:
            max(fitting, key=sum).append(length)
        else:
            expected.append([length])
    got = packed_matrices.best_fit_decreasing(lengths, 100)
    assert sorted(i for s in got for i in s) == list(range(400))
    assert sorted(sum(lengths[s]) for s in got) == sorted(map(sum, expected))


def test_token_ids_too_large_for_a_matrix_are_refused():
    assert packed_matrices.narrow_ids(np.array([0, 65535], "<u4")).tolist() == [0, 65535]
    with pytest.raises(ValueError):
        packed_matrices.narrow_ids(np.array([1, 65536], "<u4"))


def test_fingerprints_ignore_order_and_add_up(spark, documents, rows):
    a, b = "one two three four\nfive six seven", "eight nine ten"
    whole, turned, first, second = fingerprints.fingerprints([f"{a}\n{b}", f"{b}\n{a}", a, b])
    assert whole == turned == fingerprints.combine(first, second)
    assert fingerprints.combine(whole, second, -1) == first
    done = fingerprints.compare_with_edits(spark, documents).collect()

    def place(row):  # descending ids, nulls last, then Spark's hash of the text
        digest = 42 if row[1] is None else xxhash.xxh64_intdigest(row[1], 42)
        return row[0] is None, -(row[0] or 0), digest - (digest >> 63 << 64)
    ordered = sorted(rows, key=place)
    texts, expected = [r[1] or "" for r in ordered], []
    for r, t, following in zip(ordered, texts, texts[1:] + texts[:1]):
        edited = t[:len(t) - len(t) // 3] + following[:len(t) // 3]
        of, of_edited, of_next = (fingerprints.vectors([x])[1] for x in (t, edited, following))
        expected.append((r[0], len(t), hashlib.sha256(edited.encode()).hexdigest(), *fingerprints.fingerprints([t, edited]),
                         *(float(fingerprints.likeness(of, other)[0]) for other in (of_edited, of_next))))
    # Spark breaks long base64 into lines.
    done = [tuple(v.replace("\r\n", "") if isinstance(v, str) else v for v in r) for r in done]
    assert sorted(done, key=repr) == sorted(expected, key=repr)


def test_likeness_of_very_long_repetitive_texts():
    _, counts = fingerprints.vectors(["one two three\n" * 45_000, "one two three\n" * 30_000])
    assert fingerprints.likeness(counts[:1], counts[1:])[0] == pytest.approx(1 - 15 ** 2 / (45 ** 2 + 30 ** 2))


def test_vector_search_matches_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=8).round(2).tolist()) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 340)] + [vectors[5]]
    odd = [(400, None), (500, [1.0, None] * 4), (600, [float("nan")] * 8), (700, [1.0] * 3), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(3)
    got = vector_search.top_inner_products(spark, table.filter("vec_id % 100 = 0"), table).collect()
    held = {i: np.floor(np.float32(v).astype(float) * 1024) for i, v in vectors}
    expected = []
    for q in (0, 100, 200, 300):
        best = sorted((-int(held[q] @ v), i) for i, v in held.items() if i != q)[:10]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected


def test_languages_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = languages.document_languages(spark, folder).filter("held_out")
    known = spark.read.parquet(f"{folder}/documents.parquet").filter("lang IS NOT NULL").select("doc_id", "lang")
    right = got.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_learn_as_much_from_repeated_texts(spark):
    once = spark.createDataFrame([(prose(k, 30), "en") for k in range(40)], "text string, lang string")
    copies = once.crossJoin(spark.range(20)).select("text", "lang")
    expected, got = (languages.fit_languages(spark, x, 10).entropies([prose(50, 30)])[0] for x in (once, copies))
    assert np.allclose(got, expected)


def test_lowest_hashes_match_a_sort(spark):
    ends = [(-(1 << 63)), -1, 0, 1, (1 << 63) - 1]
    own = {"en": [k * 0x9E3779B97F4A7C15 % (1 << 64) - (1 << 63) for k in range(1, 3001)] + ends, "de": ends, "fr": [7]}
    rows = spark.createDataFrame([(lang, h) for lang, hashes in own.items() for h in hashes], "lang string, hash long")
    for most in (1, 5, 800):
        got = {(r.lang, r.nth): r.hash for r in languages.lowest_hashes(rows, most).collect()}
        assert got == {(lang, k + 1): h for lang, hashes in own.items() for k, h in enumerate(sorted(hashes)[:most])}


def test_languages_without_letters_or_labels(spark, documents):
    none = documents.select("text", F.lit(None).cast("string").alias("lang"))
    assert {r.lang_pred for r in languages.identify_languages(spark, documents, none).collect()} == {"und"}
    got = languages.identify_languages(spark, documents, documents.select("text", "lang")).collect()
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in got)


def test_mixing_reaches_its_targets(spark, documents, rows):
    labels = spark.createDataFrame([(i, ("a", "b")[i % 2]) for i in range(15)], "doc_id long, domain string")
    mixed = mixing.mix_documents(spark, documents, labels, {"a": 0.5, "b": 0.5}).collect()
    assert len(mixed) == len(rows) and all(r.rate >= 0 and r.copies >= 0 for r in mixed)
    tokens = sum(r.tokens for r in mixed)
    for k in range(2):
        assert sum(r.tokens * r.rate * r.posteriors[k] for r in mixed) / tokens == pytest.approx(0.5, abs=0.01)
    empty = mixing.mix_documents(spark, documents.limit(0), labels, {"a": 1.0}).collect()
    assert empty == []


def test_pipeline_stages_keep_the_columns_and_take_empty_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    nothing = documents.limit(0)
    for _, apply in corpus_pipeline.STAGES[:-1]:
        assert apply(spark, nothing, folder).columns == documents.columns
        assert apply(spark, nothing, folder).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, nothing, folder).count() == 0
    # Columns with names that the stages use themselves come out as they were.
    clashing = ("rows", "first_id", "score", "n_bytes", "rate", "copy", "copies", "accepted", "own_1")
    kept = documents.withColumns({c: F.concat(F.lit(c), "doc_id") for c in clashing})
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, apply(spark, kept, folder), "kept")
    assert kept.count() > 0 and all(r[c] == f"{c}{r.doc_id}" for r in kept.collect() for c in clashing)
    assert corpus_pipeline.run(spark, folder).count() > 0
