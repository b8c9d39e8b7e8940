import json

from manaflow.operators import collection as CO
from manaflow.operators import signups as SU

REQ = "request_id long, username string, payload string"


def requests(spark, rows):
    return spark.createDataFrame(rows, REQ)


def accounts(spark, rows):
    return spark.createDataFrame(rows, "id long, uid string, username string")


def test_items_parse_types_exactly(spark):
    # Made-up payload mixing valid items with wrong types and shapes.
    payload = json.dumps({"ids": [["a", "c1", 2], ["a", "c2", "-3"], ["a", "c3", 2.0],
                                  ["a", "c4", 2.5], ["a", "c5", True], ["a", "c6"],
                                  ["a", "c7", 1, "foil"], [1, "c8", 1], "junk", None,
                                  ["a", "c9", "+4"], ["a", "c10", " 4"]]})
    got = {r["item_pos"]: r for r in CO.collection_items(
        requests(spark, [(1, "u", payload), (1, "u", payload)])).collect()}
    assert len(got) == 12
    assert (got[1]["amount"], got[1]["well_formed"]) == (2, True)
    assert (got[2]["amount"], got[2]["well_formed"]) == (-3, True)
    assert (got[3]["amount"], got[3]["well_formed"]) == (2, True)
    assert got[4]["amount"] is None and not got[4]["well_formed"]
    assert got[5]["amount"] is None and not got[5]["well_formed"]
    assert not got[6]["well_formed"] and not got[7]["well_formed"]
    assert got[8]["set_code"] is None and got[8]["card_id"] == "c8" and not got[8]["well_formed"]
    assert got[9]["set_code"] is None and not got[9]["well_formed"]
    assert got[10]["set_code"] is None and not got[10]["well_formed"]
    assert (got[11]["amount"], got[11]["well_formed"]) == (4, True)
    assert not got[12]["well_formed"]


def test_unparsed_payloads_give_one_malformed_row_and_empty_list_none(spark):
    # Made-up payloads; request 2 is deliberately truncated JSON.
    rows = [(1, "u", None), (2, "u", '{"ids": [["a", "b", 1]'), (3, "u", '{"cards": []}'),
            (4, "u", '{"ids": []}'), (5, "u", '{"ids": 7}')]
    got = CO.collection_items(requests(spark, rows)).collect()
    assert sorted(r["request_id"] for r in got) == [1, 2, 3, 5]
    assert all(r["item_pos"] is None and not r["well_formed"] for r in got)


def test_encoded_payload_matches_python_json(spark):
    items = [["set", "Ünïcode ☃ 😀", 3], ["q\"uote", "back\\slash\nnew", -1], ["a", "\x7f", "2"]]
    rows = [(1, "u", json.dumps({"ids": items})), (2, "u", '{"ids": []}'),
            (3, "u", '{"ids": [["a", "b", 1.5]]}'), (4, "u", None)]
    got = {r["request_id"]: r["payload"] for r in
           CO.encode_collection_payload(requests(spark, rows)).collect()}
    typed = [[s, c, int(a)] for s, c, a in items]
    assert got == {1: '{ "ids":' + json.dumps(typed) + "}", 2: '{ "ids":' + json.dumps([]) + "}"}


def test_users_resolve_ignoring_case_but_not_spaces(spark):
    # Made-up accounts and usernames.
    acc = accounts(spark, [(1, "u1", "LedgerKeeper"), (2, "u2", "ørjan")])
    reqs = requests(spark, [(1, "ledgerkeeper", None), (2, "ØRJAN", None), (3, " ørjan", None),
                            (4, None, None)])
    got = {r["request_id"]: r["user_id"] for r in CO.resolve_users(reqs, acc).collect()}
    assert got == {1: 1, 2: 2, 3: None, 4: None}


def _warehouse(spark):
    # A made-up warehouse: two sets, three card rows, two accounts.
    cards = spark.createDataFrame([(10, "c1", 1), (11, "c2", 1), (12, "c1", 2), (9, "c1", 1)],
                                  "id long, source_id string, card_set_id long")
    sets = spark.createDataFrame([(1, "aaa"), (2, "bbb")], "id long, shorthand string")
    acc = accounts(spark, [(7, "x", "alice"), (8, "y", "bob")])
    return acc, cards, sets


def test_requests_are_accepted_or_rejected_whole(spark):
    acc, cards, sets = _warehouse(spark)
    rows = [
        (1, "Alice", json.dumps({"ids": [["aaa", "c1", 2], ["aaa", "c1", 1], ["aaa", "c2", -5]]})),
        (2, "alice", json.dumps({"ids": [["aaa", "c1", 2], ["bbb", "c2", 1]]})),
        (3, "carol", json.dumps({"ids": [["aaa", "c1", 2]]})),
        (4, "bob", json.dumps({"ids": [["aaa", "c1", 2], ["aaa", "c1"]]})),
        (5, "bob", '{"ids": []}'),
        (6, "bob", json.dumps({"ids": [["aaa", "C1", 1]]})),
        (1, "Alice", json.dumps({"ids": [["aaa", "c1", 2], ["aaa", "c1", 1], ["aaa", "c2", -5]]})),
    ]
    reqs = requests(spark, rows)
    status = {r["request_id"]: (r["accepted"], r["reason"], r["n_items"]) for r in
              CO.validate_collection_requests(reqs, acc, cards, sets).collect()}
    assert status == {1: (True, None, 3), 2: (False, "unknown_card", 2),
                      3: (False, "unknown_user", 1), 4: (False, "malformed", 2),
                      5: (True, None, 0), 6: (False, "unknown_card", 1)}
    deltas = sorted(tuple(r) for r in CO.collection_deltas(reqs, acc, cards, sets).collect())
    assert deltas == [(7, 9, 3, 2), (7, 11, -5, 1)]


def test_balances_keep_zero_and_negative_totals(spark):
    bal = spark.createDataFrame([(1, 1, 2), (1, 2, 5)], "user_id long, card_id long, quantity long")
    d = spark.createDataFrame([(1, 1, -2, 1), (2, 3, -1, 1)],
                              "user_id long, card_id long, quantity long, n_items long")
    got = sorted(tuple(r) for r in CO.merge_balances(bal, d).collect())
    assert got == [(1, 1, 0), (1, 2, 5), (2, 3, -1)]


def test_signups_decide_in_request_order(spark):
    # Made-up signups covering every rule.
    acc = accounts(spark, [(5, "u", "Existing1")])
    rows = [(1, "newname", 10), (2, "NEWNAME", 10), (3, "short", 10), (4, "okname", 5),
            (5, "existing1", 9), (6, "okname", 6), (7, None, 9), (8, " spaced ", None),
            (9, "ünïcode", 8), (1, "newname", 10)]
    req = spark.createDataFrame(rows, "request_id long, username string, password_length int")
    got = {r["request_id"]: (r["accepted"], r["reason"]) for r in
           SU.validate_signups(req, acc).collect()}
    assert got == {1: (True, None), 2: (False, "taken"), 3: (False, "username_length"),
                   4: (False, "password_length"), 5: (False, "taken"), 6: (True, None),
                   7: (False, "username_length"), 8: (False, "password_length"),
                   9: (True, None)}
    new = SU.signup_accounts(req, acc).collect()
    assert sorted((r["id"], r["username"]) for r in new) == [(6, "newname"), (7, "okname"),
                                                             (8, "ünïcode")]
    assert len({r["uid"] for r in new}) == 3 and all(len(r["uid"]) == 36 for r in new)
