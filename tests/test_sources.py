import json
import os

import pytest
from pyspark.sql import functions as F

from manaflow.schemas import BULK_CARD
from manaflow.sources.files import scan_bulk_json, scan_set_catalog
from manaflow.sources.warehouse import Warehouse
from tests.cards import feed, sample_cards

# A made-up catalog set with quotes, non-ASCII text and an unknown field.
SET = {"id": "s-1", "object": "set", "code": "abc", "name": "Ä \"quoted\" set",
       "set_type": "core", "search_uri": "u", "icon_svg_uri": None, "released_at": "2020-02-03",
       "card_count": 5, "digital": False, "extra_field": {"ignored": True}}


def _records(df):
    return sorted(json.dumps(r.asDict(recursive=True), sort_keys=True) for r in df.collect())


def test_bulk_json_array_round_trips(spark, work):
    cards = sample_cards()
    path = os.path.join(work, "bulk.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(cards, f, indent=2, ensure_ascii=False)
    got = scan_bulk_json(spark, path)
    assert got.schema == BULK_CARD
    assert _records(got) == _records(feed(spark, cards))


@pytest.mark.parametrize("layout", [{"indent": 2}, {"indent": None}, {"separators": (",", ":")}, "lines"])
def test_one_array_is_read_by_many_tasks_in_any_layout(spark, work, layout):
    # Made-up texts with brackets, quotes and backslashes, and the key that the file is cut at.
    odd = ['},{', '\\', '"set_id"', 'the "set_id', ']}"', "é\n\t", "x" * 5000, ""]
    cards = [dict(c, id=f"{c['id']}-{k}", oracle_text=odd[k % len(odd)], unknown=[{"set_id": "[{"}] * (k % 3))
             for k in range(40) for c in sample_cards()]
    path = os.path.join(work, "bulk.json")
    with open(path, "w", encoding="utf-8") as f:
        if layout == "lines":
            f.write("[\n" + ",\n".join(json.dumps(c, ensure_ascii=False) for c in cards) + "\n]\n")
        else:
            json.dump(cards, f, ensure_ascii=False, **layout)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(path, lineSep='"set_id"').rdd.getNumPartitions() > 50
        got = _records(scan_bulk_json(spark, path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == _records(feed(spark, cards))


@pytest.mark.parametrize("damage", ['[{"id": "a"}', '[{"id": "a"}, {"id": ]', '[{"id": "a"}, 5]', '[{"id": "a"} {"id": "b"}] x',
                                    '[{"id": "a", "set_id": "b}]', '{"id": "a"}', '[{"id": "a"}{"id": "b"}]x'])
def test_damaged_arrays_fail(spark, work, damage):
    path = os.path.join(work, "damaged.json")
    with open(path, "w") as f:
        f.write(damage)
    with pytest.raises(Exception):
        scan_bulk_json(spark, path).collect()


def test_empty_array_has_no_records(spark, work):
    path = os.path.join(work, "none.json")
    with open(path, "w") as f:
        f.write("[ ]\n")
    assert scan_bulk_json(spark, path).collect() == []


def test_bulk_json_lines_and_missing_fields(spark, work):
    path = os.path.join(work, "bulk.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.write(json.dumps({"id": "x", "name": "only two", "unknown": 1}) + "\n")
    row = scan_bulk_json(spark, path, json_lines=True).first()
    assert row["id"] == "x" and row["card_faces"] is None and row["cmc"] is None


def test_bulk_json_missing_file_and_bad_type_fail(spark, work):
    with pytest.raises(Exception):
        scan_bulk_json(spark, os.path.join(work, "absent.json")).count()
    # A made-up record whose cmc is deliberately not a number.
    path = os.path.join(work, "bad.json")
    with open(path, "w") as f:
        json.dump([{"id": "x", "cmc": "not a number"}], f)
    with pytest.raises(Exception):
        scan_bulk_json(spark, path).collect()


def test_catalog_envelopes_any_grouping_same_rows(spark, work):
    sets = [dict(SET, id=f"s-{i}", code=f"c{i}") for i in range(7)] + [dict(SET)]
    for name, groups in (("one", [sets]), ("many", [sets[:2], sets[2:5], sets[5:]])):
        folder = os.path.join(work, name)
        os.makedirs(folder)
        for i, g in enumerate(groups):
            with open(os.path.join(folder, f"page{i}.json"), "w", encoding="utf-8") as f:
                json.dump({"object": "list", "has_more": False, "data": g}, f, ensure_ascii=False)
        got = scan_set_catalog(spark, folder)
        assert got.count() == 8
        assert got.filter(F.col("id") == "s-1").count() == 2
        assert got.filter(F.col("name") == SET["name"]).count() == 8


def test_catalog_envelope_without_data_fails(spark, work):
    path = os.path.join(work, "nodata.json")
    with open(path, "w") as f:
        json.dump({"object": "list", "has_more": False}, f)
    with pytest.raises(Exception):
        scan_set_catalog(spark, path).collect()


def test_warehouse_append_and_replace_keep_text_exact(spark, work):
    wh = Warehouse(spark, os.path.join(work, "wh"))
    text = "Ünï \"q\" 'x'\nline"
    wh.append("card_type", spark.createDataFrame([(1, text)], "id long, name string"))
    wh.append("card_type", spark.createDataFrame([(2, None)], "id long, name string"))
    wh.replace("card_type", wh.read("card_type").withColumn("id", F.col("id") + 10))
    assert sorted((r["id"], r["name"]) for r in wh.read("card_type").collect()) == [
        (11, text), (12, None)]


def test_bulk_json_converts_to_parquet_exactly(spark, work):
    from manaflow.sources.files import convert_bulk_json
    cards = sample_cards() * 3
    path = os.path.join(work, "bulk.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(cards, f, ensure_ascii=False)
    converted = convert_bulk_json(spark, path, os.path.join(work, "bulk.parquet"), partitions=4)
    assert converted.schema == BULK_CARD
    assert _records(converted) == _records(feed(spark, cards))
