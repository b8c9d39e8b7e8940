from pyspark.sql import functions as F

from manaflow.operators import normalize as N
from tests.cards import card, face, feed, sample_cards


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_conform_cards_pads_missing_columns(spark):
    df = spark.createDataFrame([("x", "n")], "id string, name string")
    out = N.conform_cards(df)
    assert out.columns == [
        "name", "mana_cost", "oracle_text", "flavor_text", "artist", "collector_number", "power",
        "toughness", "set", "id", "cmc", "oracle_id", "rarity", "layout", "card_faces", "image_uris",
        "loyalty", "type_line", "all_parts"]
    assert out.schema["card_faces"].dataType.elementType["image_uris"] is not None
    assert out.first()["cmc"] is None


def test_card_rows_keep_root_image_only_without_faces(spark):
    out = {r["id"]: r for r in N.card_rows(feed(spark, sample_cards())).collect()}
    assert out["single"]["normal"] == "img"
    assert out["flip"]["normal"] is None
    assert out["empty"]["normal"] is None
    assert out["single"]["power"] == "*" and out["single"]["loyalty"] == "X"
    assert out["single"]["collector_number"] == "007" and out["single"]["cmc"] == 0.5
    assert len(N.card_rows(feed(spark, sample_cards())).columns) == 16


def test_shared_image_faces_take_root_image_and_oracle_id(spark):
    faces = N.faces_shared_image(feed(spark, sample_cards()))
    got = rows(faces, "id", "name", "image", "oracle_id", "mana_cost", "oracle_text", "face_pos")
    assert got == [("flip", "A", "root-img", "root-o", "{1}", "x", 1),
                   ("flip", "B", "root-img", "root-o", None, None, 2)]


def test_own_image_faces_collapse_identical_faces(spark):
    faces = N.faces_own_image(feed(spark, sample_cards()))
    got = rows(faces, "id", "name", "image", "face_pos")
    assert ("twins", "T", "t", 1) in got and ("twins", "U", "u", 3) in got
    assert len([g for g in got if g[0] == "twins"]) == 2
    reversible = [r for r in faces.collect() if r["id"] == "reversible"]
    assert {r["image"] for r in reversible} == {"r1", "r2"}
    assert {r["cmc"] for r in reversible} == {3.0}
    assert {r["oracle_id"] for r in reversible} == {"r-o"}


def test_faces_never_inherit_root_cmc_and_empty_list_gives_nothing(spark):
    faces = N.card_faces(feed(spark, sample_cards()))
    assert faces.filter(F.col("id") == "flip").select("cmc").distinct().first()[0] is None
    assert faces.filter(F.col("id") == "empty").count() == 0
    assert faces.filter(F.col("id") == "single").count() == 0


def test_repeated_records_collapse_only_in_own_image_branch(spark):
    recs = sample_cards() + sample_cards()
    faces = N.card_faces(feed(spark, recs))
    assert faces.filter(F.col("id") == "transform").count() == 2
    assert faces.filter(F.col("id") == "flip").count() == 4


def test_null_face_element_still_gives_a_row(spark):
    recs = [card("nulls", image=None, faces=[None, face("Z", "Card", image="z")])]
    faces = N.card_faces(feed(spark, recs)).collect()
    assert len(faces) == 2
    assert any(r["name"] is None and r["face_pos"] == 1 for r in faces)


def test_card_parts_keep_self_links_and_repeats(spark):
    recs = sample_cards() + [card("transform", parts=[
        {"object": "related_card", "component": "combo_piece", "id": "transform"}]), 
        card("nullpart", parts=[None]), card("noparts", parts=[])]
    parts = N.card_parts(feed(spark, recs))
    got = rows(parts, "card_id", "component", "related_card")
    assert got.count(("transform", "combo_piece", "transform")) == 2
    assert ("nullpart", None, None) in got
    assert not [g for g in got if g[0] == "noparts"]


def test_root_tokens_keep_double_space_dash_and_slashes(spark):
    toks = N.type_tokens_root(feed(spark, sample_cards()))
    single = [r["type_name"] for r in sorted(toks.filter(F.col("id") == "single").collect(),
                                               key=lambda r: r["order"])]
    assert single == ["Creature", "—", "Elf", "", "Warrior"]
    flip = [r["type_name"] for r in toks.filter(F.col("id") == "flip").collect()]
    assert "//" in flip


def test_face_tokens_continue_order_across_faces(spark):
    toks = N.type_tokens_faces(feed(spark, sample_cards()))
    rev = sorted((r["order"], r["type_name"]) for r in
                 toks.filter(F.col("id") == "reversible").collect())
    assert rev == [(1, "Land"), (2, "Land"), (3, "—"), (4, "Forest")]
    twins = sorted((r["order"], r["type_name"]) for r in
                   toks.filter(F.col("id") == "twins").collect())
    assert twins == [(1, "Card"), (2, "Card")]


def test_bridge_is_root_else_faces_and_survives_all_root_feed(spark):
    bridge = N.card_type_tokens(feed(spark, sample_cards()))
    root = N.type_tokens_root(feed(spark, sample_cards()))
    faces = N.type_tokens_faces(feed(spark, sample_cards()))
    assert bridge.count() == root.count() + faces.count()
    only_root = N.card_type_tokens(feed(spark, [card("a"), card("b", type_line="Land")]))
    assert only_root.count() == 4


def test_vocabulary_tags_origin_and_repeats_shared_tokens(spark):
    vocab = N.type_vocabulary(feed(spark, sample_cards()))
    got = rows(vocab, "name", "origin")
    assert ("Land", "face") in got and ("Creature", "root") in got
    assert ("—", "root") in got and ("—", "face") in got
    assert ("", "root") in got


def test_distinct_values_and_sets(spark):
    f = feed(spark, sample_cards() + [card("z", rarity=None, layout="Normal", set_type=None)])
    assert {r[0] for r in N.distinct_rarities(f).collect()} == {"common", None}
    assert {r[0] for r in N.distinct_layouts(f).collect()} >= {"normal", "Normal", "flip"}
    assert {r[0] for r in N.distinct_set_types(f).collect()} == {"core", None}
    assert N.sets_from_cards(f).count() == 2


def test_one_record_per_id_prefers_least_collector_number_then_image(spark):
    recs = [card("d", collector_number="2", image="b"), card("d", collector_number="10", image="z"),
            card("d", collector_number="10", image=None), card("e")]
    one = {r["id"]: r for r in N.one_record_per_id(feed(spark, recs)).collect()}
    assert one["d"]["collector_number"] == "10" and one["d"]["image_uris"] is None
    assert len(one) == 2


def test_feed_duplicate_ids_counts_variants(spark):
    recs = [card("d"), card("d"), card("d", flavor_text="other"), card("u")]
    got = rows(N.feed_duplicate_ids(feed(spark, recs)), "id", "n_records", "n_variants")
    assert got == [("d", 3, 2)]
