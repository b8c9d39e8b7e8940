"""Catalog reconciliation and key checks on small tables, with the expected rows written out."""

import datetime as dt

import pytest

from manaflow.operators import catalog as C
from manaflow.operators import quality as Q
from manaflow.schemas import CATALOG_SET

DAY = dt.date(2020, 1, 2)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def sets(spark):
    """Sets 1 to 4: complete, without icon, without date, gone from the catalog."""
    return spark.createDataFrame([
        (1, "u1", "aa", 1, "icon-1", DAY), (2, "u2", "bb", 1, None, DAY), (3, "u3", "cc", 9, "icon-3", None),
        (4, "u4", "dd", 1, None, None)],
        "id long, source_id string, shorthand string, set_type_id long, icon string, release_date date")


@pytest.fixture(scope="module")
def catalog(spark):
    """Counts agree for aa, differ for bb, lack stored cards for cc; ee is new and listed twice, ff is empty."""
    listed = [("u1", "aa", "other", "2020-01-02", 2), ("u2", "bb", "icon-b", None, 5),
              ("u3", "cc", None, "2021-03-04", 1), ("u5", "ee", None, None, 7), ("u5", "ee", None, None, 7),
              ("u6", "ff", None, None, 0)]
    return spark.createDataFrame([
        {"id": i, "object": "set", "code": code, "name": code.upper(), "set_type": "core", "search_uri": f"find/{code}",
         "icon_svg_uri": icon, "released_at": day, "card_count": n, "digital": False, "parent_set_code": None}
        for i, code, icon, day, n in listed], CATALOG_SET)


@pytest.fixture(scope="module")
def cards(spark):
    return spark.createDataFrame([(1, "c1", 1), (2, "c2", 1), (3, "c3", 2), (4, "c4", 8), (5, "c5", 8)],
                                 "id long, source_id string, card_set_id long")


def test_incomplete_sets_and_what_the_catalog_fills_in(sets, catalog):
    assert rows(C.incomplete_sets(sets)) == [(2, "u2"), (3, "u3"), (4, "u4")]
    assert rows(C.set_backfill_candidates(catalog, sets)) == [("u2", "icon-b", None), ("u3", None, "2021-03-04")]
    assert rows(C.backfill_sets(sets, catalog)) == [
        (2, "u2", "icon-b", DAY), (3, "u3", "icon-3", dt.date(2021, 3, 4))]


def test_sets_to_fetch_again(sets, catalog, cards):
    assert rows(C.cards_per_set(cards, sets)) == [("aa", 2), ("bb", 1)]
    assert rows(C.stale_sets(catalog, cards, sets)) == [
        ("bb", 5, "find/bb", 1), ("cc", 1, "find/cc", None), ("ee", 7, "find/ee", None)]


def test_new_sets_are_listed_once(sets, catalog):
    assert [r["code"] for r in C.new_catalog_sets(catalog, sets).orderBy("code").collect()] == ["ee", "ff"]


def test_dangling_keys_name_the_link_and_count_its_rows(spark, sets, cards):
    types = spark.createDataFrame([(1, "core")], "id long, name string")
    faces = spark.createDataFrame([(1,), (77,), (None,)], "card_id long")
    parts = spark.createDataFrame([(5,), (78,), (78,), (78,)], "card_id long")
    assert rows(Q.dangling_keys(sets, types, cards, faces, parts)) == [
        ("card.card_set_id", 8, 2), ("card_face.card_id", 77, 1), ("card_part.card_id", 78, 3),
        ("card_set.set_type_id", 9, 1)]
