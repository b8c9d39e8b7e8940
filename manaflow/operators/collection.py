"""Users' collection change requests, handled as a table of requests.

A request carries ``{"ids": [[set_code, card_id, amount], ...]}``. It is
parsed into typed items, tied to an account by username (ignoring case), and
accepted or rejected whole. Accepted items add their signed amounts to the
per-user, per-card quantities. Repeated request ids count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manaflow.functions.columns import json_string, lower_name
from manaflow.session import written

ITEM_COLUMNS = ["request_id", "username", "item_pos", "set_code", "card_id", "amount",
                "well_formed"]
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; repeated rows of an id are copies."""
    return requests.dropDuplicates(["request_id"])


def _as_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _as_integer(v: Column) -> Column:
    """An integer amount: a number without a fractional part, or a string of an
    optionally signed decimal integer. Anything else is NULL."""
    t = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    dbl = F.try_variant_get(v, "$", "double")
    return (
        F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
        .when(t.startswith("DECIMAL") & text.rlike(r"\A-?[0-9]+(\.0*)?\z"),
              F.substring_index(text, ".", 1).try_cast("bigint"))
        .when(t.isin("DOUBLE", "FLOAT") & (dbl == F.floor(dbl)), dbl.try_cast("bigint"))
        .when((t == "STRING") & text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
    )


def collection_items(requests: DataFrame) -> DataFrame:
    """Typed items of each request, flagged well-formed or not.

    A payload that does not parse, or has no ``ids`` array, gives one row of
    NULLs flagged malformed; an empty array gives no rows. Parsing uses the
    variant type, so a JSON string ``"2"`` and a number ``2`` stay distinct.
    """
    req = distinct_requests(requests).select("request_id", "username", "payload")
    # The parser stops after the first value; inside a list and an object, what follows it is an error.
    whole = F.try_parse_json(F.concat(F.lit('{"p":'), "payload", F.lit("}"))).isNotNull()
    parsed = req.withColumn("_v", F.when(whole, F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))))).withColumn(
        "_ids", F.try_variant_get("_v", "$[0].ids", "array<variant>"))
    listed = F.col("_ids").isNotNull() & F.schema_of_variant(
        F.try_variant_get("_v", "$[0].ids", "variant")).startswith("ARRAY")
    exploded = parsed.select(
        "request_id", "username", listed.alias("_listed"),
        F.posexplode_outer(F.when(listed, F.col("_ids"))).alias("_pos", "_e"))
    exploded = exploded.filter(~F.col("_listed") | F.col("_pos").isNotNull())
    elem = F.try_variant_get("_e", "$", "array<variant>")
    is_list = F.col("_e").isNotNull() & F.schema_of_variant("_e").startswith("ARRAY")
    items = exploded.select(
        "request_id", "username",
        F.when(F.col("_listed"), F.col("_pos") + 1).cast("int").alias("item_pos"),
        F.when(is_list, elem).alias("_t"))
    first, second, third = (F.get("_t", i) for i in range(3))
    out = items.select(
        "request_id", "username", "item_pos",
        _as_string(first).alias("set_code"),
        _as_string(second).alias("card_id"),
        _as_integer(third).alias("amount"),
        F.size("_t").alias("_n"))
    well = (F.col("_n") == 3) & F.col("set_code").isNotNull() & F.col("card_id").isNotNull() \
        & F.col("amount").isNotNull()
    return out.select(*ITEM_COLUMNS[:-1], F.coalesce(well, F.lit(False)).alias("well_formed"))


def encode_collection_payload(requests: DataFrame) -> DataFrame:
    """The JSON text handed on for each request whose items are all well formed.

    ``{ "ids":[["set", "card", 2], ...]}`` with a comma and one space between
    array elements and non-ASCII text as ``\\u`` escapes; an empty list counts.
    A request's items are bounded by its own payload, so gathering them per
    request keeps every group small.
    """
    item_json = F.concat(F.lit("["), json_string("set_code"), F.lit(", "),
                         json_string("card_id"), F.lit(", "), F.col("amount").cast("string"),
                         F.lit("]"))
    per_request = collection_items(requests).groupBy("request_id").agg(
        F.bool_and("well_formed").alias("_ok"),
        F.sort_array(F.collect_list(F.struct("item_pos", item_json.alias("j")))).alias("_items"))
    ids = distinct_requests(requests).select("request_id")
    # A request without item rows had an empty list: unparsed payloads give a malformed row.
    kept = ids.join(per_request, "request_id", "left").filter(F.coalesce("_ok", F.lit(True)))
    body = F.array_join(F.transform(F.coalesce("_items", F.array()), lambda x: x["j"]), ", ")
    return kept.select("request_id",
                       F.concat(F.lit('{ "ids":['), body, F.lit("]}")).alias("payload"))


def resolve_users(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """The least account id whose username equals the request's, ignoring case.

    The lookup has only the names that the requests use. It is written before it is
    joined: an aggregation straight below the join would keep Spark from splitting a user
    who sends many requests.
    """
    req = distinct_requests(requests).select("request_id", "username").withColumn(
        "_name", lower_name("username"))
    named = accounts.select("id", lower_name("username").alias("_name")).join(
        req.select("_name").distinct(), "_name", "left_semi")
    names = written(named.groupBy("_name").agg(F.min("id").alias("user_id")), "account-names")
    return req.join(names, "_name", "left").select(
        "request_id", "username", "user_id")


def stored_card_keys(stored_cards: DataFrame, stored_sets: DataFrame) -> DataFrame:
    """(set code, card source id) to the least stored card id under that set."""
    sets = (stored_sets.select(F.col("id").alias("card_set_id"),
                                                 F.col("shorthand").alias("set_code")))
    return (stored_cards.select("id", F.col("source_id").alias("card_id"), "card_set_id")
            .join(sets, "card_set_id").groupBy("set_code", "card_id")
            .agg(F.min("id").alias("stored_card_id")))


def checked_requests(requests: DataFrame, accounts: DataFrame, stored_cards: DataFrame,
             stored_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-request statuses and the parsed items with their stored card ids.

    Payloads are parsed once, and only the cards that they name are looked up.
    """
    items = written(collection_items(requests), "request-items")
    named = stored_cards.join(items.select(F.col("card_id").alias("source_id")).distinct(), "source_id", "left_semi")
    items = items.join(written(stored_card_keys(named, stored_sets), "card-keys"), ["set_code", "card_id"], "left")
    per_request = items.groupBy("request_id").agg(
        F.count("item_pos").alias("n_items"),
        F.bool_and("well_formed").alias("_ok"),
        F.bool_and(F.col("stored_card_id").isNotNull()).alias("_found"))
    users = resolve_users(requests, accounts)
    status = users.join(per_request, "request_id", "left")
    reason = (F.when(~F.coalesce("_ok", F.lit(True)), F.lit("malformed"))
              .when(F.col("user_id").isNull(), F.lit("unknown_user"))
              .when(~F.coalesce("_found", F.lit(True)), F.lit("unknown_card")))
    status = status.select(
        "request_id", "user_id", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        reason.isNull().alias("accepted"), reason.alias("reason"))
    return status, items


def validate_collection_requests(requests: DataFrame, accounts: DataFrame,
                                 stored_cards: DataFrame, stored_sets: DataFrame) -> DataFrame:
    """Accept or reject each request whole; the first failing rule is the reason."""
    return checked_requests(requests, accounts, stored_cards, stored_sets)[0]


def collection_deltas(requests: DataFrame, accounts: DataFrame, stored_cards: DataFrame,
                      stored_sets: DataFrame) -> DataFrame:
    """Summed amounts of accepted requests per (user, stored card); no floor at zero."""
    status, items = checked_requests(requests, accounts, stored_cards, stored_sets)
    return deltas_of_accepted(items, status)


def deltas_of_accepted(items: DataFrame, status: DataFrame) -> DataFrame:
    """Sum the items of accepted requests per (user, stored card).

    The sum is partial per task, so a user sending many requests reaches the
    shuffle as one row per card per task.
    """
    accepted = status.filter("accepted").select("request_id", "user_id")
    return (items.join(accepted, "request_id")
            .groupBy("user_id", F.col("stored_card_id").alias("card_id"))
            .agg(F.sum("amount").cast("long").alias("quantity"),
                 F.count(F.lit(1)).alias("n_items")))


def merge_balances(balances: DataFrame, deltas: DataFrame) -> DataFrame:
    """Stored quantities plus changes; every pair on either side is kept, zeros too."""
    d = deltas.select("user_id", "card_id", F.col("quantity").alias("_delta"))
    return balances.select("user_id", "card_id", "quantity").join(
        d, ["user_id", "card_id"], "full").select(
        "user_id", "card_id",
        (F.coalesce("quantity", F.lit(0)) + F.coalesce("_delta", F.lit(0))).cast("long")
        .alias("quantity"))


def collection_set_progress(stored_collection: DataFrame, stored_cards: DataFrame,
                            stored_sets: DataFrame) -> DataFrame:
    """How much of each set a user owns; sets of which they own nothing are left out.

    Cards count by source id, so one that is stored twice counts once, and a user's
    quantities of both add up. A card is owned when that sum is above zero.
    """
    cards = stored_cards.select(F.col("id").alias("card_id"), F.col("card_set_id").alias("set_id"), "source_id")
    sizes = cards.groupBy("set_id").agg(F.countDistinct("source_id").alias("set_cards"))
    sets = stored_sets.select(F.col("id").alias("set_id"), "shorthand").join(sizes, "set_id")
    owned = (stored_collection.join(cards, "card_id").groupBy("user_id", "set_id", "source_id")
             .agg(F.sum("quantity").alias("quantity")).filter("quantity > 0")
             .groupBy("user_id", "set_id").agg(F.count(F.lit(1)).alias("owned_cards"), F.sum("quantity").alias("copies")))
    return owned.join(sets, "set_id").select(
        "user_id", "set_id", "shorthand", "owned_cards", "copies", "set_cards",
        (F.col("owned_cards") / F.col("set_cards")).alias("completion"))


def collection_history(requests: DataFrame, accounts: DataFrame, stored_cards: DataFrame, stored_sets: DataFrame,
                       balances: DataFrame) -> DataFrame:
    """Every accepted item in order of arrival, with the user's quantity of the card after it.

    Items of one request follow their position. A request that was sent late counts when it arrives.
    """
    status, items = checked_requests(requests, accounts, stored_cards, stored_sets)
    arrived = distinct_requests(requests).select("request_id", "received_at")
    accepted = status.filter("accepted").select("request_id", "user_id").join(arrived, "request_id")
    changes = items.join(accepted, "request_id").withColumn("card_id", F.col("stored_card_id"))
    before = balances.groupBy("user_id", "card_id").agg(F.sum("quantity").alias("before"))
    so_far = F.sum("amount").over(Window.partitionBy("user_id", "card_id").orderBy("received_at", "request_id", "item_pos")
                                  .rowsBetween(Window.unboundedPreceding, 0))
    return changes.join(before, ["user_id", "card_id"], "left").select(
        "request_id", "item_pos", "user_id", "card_id", "received_at", "amount",
        (F.coalesce("before", F.lit(0)) + so_far).cast("long").alias("balance"))


def missing_parts(collection: DataFrame, stored_cards: DataFrame, stored_parts: DataFrame) -> DataFrame:
    """Cards linked to what a user owns of which they own no printing, by kind of link.

    A card counts as owned by source id, however often it is stored, and another
    printing is one with the same oracle id.
    """
    keys = stored_cards.select(F.col("id").alias("card_id"), "source_id")
    owned = written(collection.join(keys, "card_id").groupBy("user_id", "source_id").agg(
        F.sum("quantity").alias("quantity")).filter("quantity > 0").select("user_id", "source_id"), "owned-cards")
    links = stored_parts.join(keys, "card_id").select("source_id", "component", "related_card").distinct()
    wanted = owned.join(links, "source_id").groupBy("user_id", "component", "related_card").agg(
        F.count(F.lit(1)).alias("needed_by"))
    oracle = stored_cards.filter("oracle_id IS NOT NULL").select("source_id", "oracle_id").distinct()
    printings = owned.join(oracle, "source_id").select("user_id", "oracle_id").distinct()
    related = oracle.withColumnRenamed("source_id", "related_card")
    covered = wanted.select("user_id", "related_card").distinct().join(related, "related_card").join(
        printings, ["user_id", "oracle_id"], "left_semi").select("user_id", "related_card")
    have = covered.unionByName(owned.withColumnRenamed("source_id", "related_card")).distinct()
    names = stored_cards.groupBy(F.col("source_id").alias("related_card")).agg(F.min_by("name", "id").alias("name"))
    return wanted.join(have, ["user_id", "related_card"], "left_anti").join(names, "related_card", "left").select(
        "user_id", "component", "related_card", "name", "needed_by")


def explain_rejected_items(requests: DataFrame, accounts: DataFrame, stored_cards: DataFrame, stored_sets: DataFrame,
                           records: DataFrame) -> DataFrame:
    """Why items of requests rejected for an unknown card matched none, and the values that would.

    ``records`` is the feed with one record per id. Causes in order: the card is stored
    under another set, its id was sent in another case, it is in the feed but not
    loaded yet, or it is unknown.
    """
    status, items = checked_requests(requests, accounts, stored_cards, stored_sets)
    rejected = status.filter("reason = 'unknown_card'").select("request_id")
    unmatched = items.filter("stored_card_id IS NULL").join(rejected, "request_id", "left_semi").select(
        "request_id", "item_pos", "set_code", "card_id", F.lower("card_id").alias("_lower"))
    named = written(unmatched.select("card_id", "_lower").distinct(), "unmatched-cards")
    lower = named.select("_lower").distinct()
    sets = stored_sets.select(F.col("id").alias("card_set_id"), F.col("shorthand").alias("set"))
    stored = stored_cards.select("id", "source_id", "card_set_id", F.lower("source_id").alias("_lower")).join(
        lower, "_lower", "left_semi")
    found = stored.join(sets, "card_set_id").select("_lower", F.struct("id", "set", "source_id").alias("card"))
    same = found.groupBy(F.col("card.source_id").alias("card_id")).agg(F.min("card").alias("same"))
    other = found.groupBy("_lower").agg(F.min("card").alias("other"))
    feed = records.select("id", "set", F.lower("id").alias("_lower")).join(lower, "_lower", "left_semi").join(
        stored.select(F.col("source_id").alias("id")), "id", "left_anti").groupBy("_lower").agg(
        F.min(F.struct("id", "set")).alias("landed"))
    causes = written(named.join(same, "card_id", "left").join(other, "_lower", "left").join(feed, "_lower", "left").select(
        "card_id",
        F.when(F.col("same").isNotNull(), "wrong_set").when(F.col("other").isNotNull(), "wrong_case")
        .when(F.col("landed").isNotNull(), "not_loaded").otherwise("unknown").alias("cause"),
        F.coalesce("same.set", "other.set", "landed.set").alias("right_set"),
        F.coalesce("same.source_id", "other.source_id", "landed.id").alias("right_card")), "causes")
    return unmatched.join(causes, "card_id").select(
        "request_id", "item_pos", "set_code", "card_id", "cause", "right_set", "right_card")
