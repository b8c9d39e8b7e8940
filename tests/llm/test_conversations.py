"""Shared beginnings and repairs of conversations, against plain re-computations. All turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from manaflow.llm.conversation_repair import cheapest_edits, repair_reports, repaired_conversations
from manaflow.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, path string"
NOTHING = hashlib.sha256().hexdigest()


def turns(seed: int, conversations: int, texts: list) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice(texts), 1, "x")
            for c in range(conversations) for t in range(rng.randrange(7))]
    rows += [(c, t, "user", "again", 2, "y") for c in range(1000, 1040) for t in range(3)]  # many copies
    rows += [(2000 + c, t, "user", "long", 3, None) for c in range(2) for t in range(60 + c)]
    return rows + rows[:3] + [(5, None, "user", "no turn", 4, None), (None, 1, "user", "no id", 5, None)]


def expected_trie(rows: list[tuple], ids: list[int]) -> list[tuple]:
    said = {c: [] for c in ids}
    for c, t, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if c is not None:
            said.setdefault(c, []).append((role or "", text or ""))
    members = defaultdict(list)
    for c, one in sorted(said.items()):
        for k in range(len(one) + 1):
            members[tuple(one[:k])].append(c)
    children, below = defaultdict(int), defaultdict(lambda: [0, 0])
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, of in members.items():
        for k in range(len(node) + 1):
            below[node[:k]][0] += node not in children
            below[node[:k]][1] += (len(of) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((of[0], len(node), members[node[:-1]][0] if node else None, len(of), children.get(node, 0), *below[node],
                   hashlib.sha256(",".join(str(c) for c in of if len(said[c]) == len(node)).encode()).hexdigest())
                  for node, of in members.items())


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_trie_matches_all_beginnings(spark, batch):
    # Turns of one number differ only by repetition, so that their order doesn't matter.
    rows = turns(1, 60, ["é", "b", "", None])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        table = spark.createDataFrame(rows, TURNS).repartition(5)
        ids = spark.range(3000, 3010).withColumnRenamed("id", "conv_id")
        got = conversation_trie(spark, table, ids).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=repr) == sorted(expected_trie(rows, range(3000, 3010)), key=repr)


def test_trie_of_nothing_and_of_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie(spark, none).collect() == []
    got = conversation_trie(spark, none, spark.range(11).withColumnRenamed("id", "conv_id")).collect()
    ends = hashlib.sha256(",".join(map(str, range(11))).encode()).hexdigest()
    assert list(map(tuple, got)) == [(0, 0, None, 11, 0, 1, 0, ends)]


def searched(rows: list[tuple]) -> tuple[int, str]:
    """The cheapest edits by uniform-cost search over (cost, letters)."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, said = heapq.heappop(heap)
        last = said[-1:]
        if (at, said[:1] == "s", last) in done:
            continue
        done.add((at, said[:1] == "s", last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        heapq.heappush(heap, (cost + 2, audit + "I", at, said[:1] + follows[-1]))
        if at < len(rows):
            initial, fault = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, said))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, said[:1] + follows[-1]))
                if initial and initial in follows:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, said[:1] + initial))
    raise AssertionError("no repair found")


def test_cheapest_edits_match_a_search():
    rng = random.Random(2)
    for _ in range(1500):
        rows = [(rng.choice(["u", "a", "s", "", "x"]), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                for _ in range(rng.randrange(9))]
        assert cheapest_edits(rows) == searched(rows), rows


def test_repairs_of_small_conversations(spark):
    rows = [(1, 0, "user", "Hi.", 0, ""), (1, 1, "assistant", "Hello.", 0, ""), (1, 4, "assistant", "Hello.", 0, ""),
            (1, 5, "user", "And then", 0, ""), (2, None, "assistant", None, 0, ""), (None, 3, "system", "Be kind!", 0, ""),
            (3, 1, "user", "x" * 3_000_000 + "?", 0, ""), (3, 2, None, "y.", 0, "")]
    table = spark.createDataFrame(rows, TURNS).repartition(3)
    got = {r.conv_id: tuple(r)[1:-1] for r in repair_reports(table).collect()}
    assert got == {1: (2, 0, 1, 1, 1, 6, "KKDD"), 2: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 3, "D"),
                   3: (0, 0, 0, 0, 1, 2, "KR")}
    hashes = {r.conv_id: r.repaired_sha256 for r in repair_reports(table).collect()}
    mended = defaultdict(list)
    for r in sorted(repaired_conversations(table).collect(), key=lambda r: r.turn):
        mended[r.conv_id].append(f"{r.role}:{r.text}")
    assert {c: hashlib.sha256("\n".join(mended[c]).encode()).hexdigest() for c in hashes} == hashes
    assert mended[1] == ["user:Hi.", "assistant:Hello."] and mended[3][1] == "assistant:y." and hashes[2] == NOTHING
    assert repair_reports(table.limit(0)).collect() == []
