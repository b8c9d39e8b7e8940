"""Repair of double inserts and refresh of stored cards, on small tables made for the tests."""

from cards import card, face, feed
from manaflow.operators import collection as CO
from manaflow.operators import quality as Q
from manaflow.plans import upkeep_jobs as UJ
from manaflow.sources.warehouse import Warehouse


def filled(spark, root, **tables):
    """A warehouse of tables given as (columns, rows)."""
    wh = Warehouse(spark, root)
    for name, (columns, rows) in tables.items():
        wh.append(name, spark.createDataFrame(rows, columns))
    return wh


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_double_inserts_become_one_and_references_follow(spark, work):
    # Set 2 repeats set 1 and card 12 repeats card 10; card 11 is stored once.
    wh = filled(
        spark, work,
        card_set=("id long, source_id string", [(1, "s"), (2, "s"), (3, "t")]),
        card=("id long, source_id string, card_set_id long", [(10, "a", 1), (11, "b", 2), (12, "a", 2)]),
        card_face=("card_id long, face_pos int, name string",
                   [(10, 1, "old"), (12, 1, "new"), (12, 2, "back"), (11, 1, "b"), (99, 1, "dangling")]),
        card_part=("card_id long, object string, component string, related_card string",
                   [(10, "o", None, "x"), (12, "o", None, "x"), (11, "o", "c", "y"), (11, "o", "c", "y")]),
        type_line=("card_id long, type_id long, order int",
                   [(10, 5, 1), (12, 6, 1), (12, 7, 2), (11, 5, 1), (11, 5, 1)]),
        collection=("user_id long, card_id long, quantity long",
                    [(1, 10, 4), (1, 12, -4), (2, 12, 3), (2, 11, 1)]))
    assert rows(UJ.repair(spark, wh), "*") == [
        ("card", 3, 2, 2), ("card_face", 5, 4, 2), ("card_part", 4, 2, 1), ("card_set", 3, 2, 0),
        ("collection", 4, 3, 2), ("type_line", 5, 3, 2)]
    assert rows(wh.read("card"), "id", "card_set_id") == [(10, 1), (11, 1)]
    assert rows(wh.read("card_face"), "card_id", "face_pos", "name") == [
        (10, 1, "old"), (10, 2, "back"), (11, 1, "b"), (99, 1, "dangling")]
    assert rows(wh.read("type_line"), "card_id", "type_id", "order") == [(10, 5, 1), (10, 7, 2), (11, 5, 1)]
    assert rows(wh.read("collection"), "user_id", "card_id", "quantity") == [(1, 10, 0), (2, 10, 3), (2, 11, 1)]
    assert all(r["rows_before"] == r["rows_after"] and not r["rows_moved"] for r in UJ.repair(spark, wh).collect())


def test_refresh_replaces_what_the_feed_lists_and_nothing_else(spark, work):
    records = feed(spark, [
        card("a", name="Renamed", type_line="Creature — Elf", parts=[{"object": "o", "component": "token", "id": "z"}] * 2),
        card("b", name="Faced", type_line=None, image=None, layout="transform",
             faces=[face("F", "Land", image="f"), face("G", None, image="g")]),
        card("not stored")])
    wh = filled(
        spark, work,
        card_type=("id long, name string", [(1, "Creature"), (2, "Elf")]),
        card=("id long, source_id string, card_set_id long, name string",
              [(10, "a", 1, "Old name"), (11, "b", 1, "Faced"), (12, "gone", 1, "Kept")]),
        card_face=("card_id long, face_pos int, name string", [(10, 1, "stale"), (12, 1, "kept")]),
        card_part=("card_id long, object string, component string, related_card string", [(10, "o", "token", "z")]),
        type_line=("card_id long, type_id long, order int", [(10, 1, 1), (10, 1, 1), (12, 2, 1)]))
    columns = {"card": ["id", "source_id", "card_set_id", "name"], "card_face": ["card_id", "face_pos", "name"]}
    first = {r["table"]: (r["rows_added"], r["rows_removed"]) for r in UJ.refresh(spark, records, wh, columns).collect()}
    # Type lines: "Creature", "—" and "Elf" replace a line stored twice; "Land" is new.
    assert first == {"card": (1, 1), "card_face": (2, 1), "card_part": (0, 0), "type_line": (3, 1)}
    assert rows(wh.read("card"), "id", "name") == [(10, "Renamed"), (11, "Faced"), (12, "Kept")]
    assert rows(wh.read("card_face"), "card_id", "face_pos", "name") == [(11, 1, "F"), (11, 2, "G"), (12, 1, "kept")]
    drift = Q.type_line_drift(records, wh.read("card"), wh.read("type_line"), wh.read("card_type"))
    assert rows(drift, "card_id", "stored_rows", "feed_tokens", "missing", "stale") == [
        (10, 3, 3, 0, 0), (11, 1, 1, 0, 0), (12, 1, None, None, None)]
    again = UJ.refresh(spark, records, wh, columns).collect()
    assert [(r["rows_added"], r["rows_removed"]) for r in again] == [(0, 0)] * 4


def test_set_progress_counts_a_card_stored_twice_once(spark):
    cards = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (3, "b", 1), (4, "c", 2)],
                                  "id long, source_id string, card_set_id long")
    sets = spark.createDataFrame([(1, "aa"), (2, "bb")], "id long, shorthand string")
    held = spark.createDataFrame([(7, 1, 3), (7, 2, -1), (7, 3, -5), (7, 4, 0), (8, 3, 1), (8, 99, 4)],
                                 "user_id long, card_id long, quantity long")
    assert rows(CO.collection_set_progress(held, cards, sets), "*") == [
        (7, 1, "aa", 1, 2, 2, 0.5), (8, 1, "aa", 1, 1, 2, 0.5)]
