"""Account signups, decided as a batch in request order.

Checks run in order: username length, password length, then that no
account, and no accepted signup with a lower request id, has the same name
ignoring case. Because a rejected request blocks nothing, the name check
reduces to "the least request id among the requests that pass the length
checks and whose name no account holds" - a grouped minimum, not a
sequential scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.functions.columns import lower_name, name_based_uuid
from manaflow.operators.collection import distinct_requests
from manaflow.operators.keys import assign_sequential_ids, max_id

MIN_USERNAME_LENGTH = 6
MIN_PASSWORD_LENGTH = 6


def length_reason(min_username_length: int = MIN_USERNAME_LENGTH,
                  min_password_length: int = MIN_PASSWORD_LENGTH) -> F.Column:
    """Why a request fails by itself, whoever else asks for the name; NULL if it doesn't."""
    short_name = F.col("username").isNull() | (F.length("username") < min_username_length)
    short_pass = F.col("password_length").isNull() | (F.col("password_length") < min_password_length)
    return F.when(short_name, F.lit("username_length")).when(short_pass, F.lit("password_length"))


def validate_signups(requests: DataFrame, accounts: DataFrame,
                     min_username_length: int = MIN_USERNAME_LENGTH,
                     min_password_length: int = MIN_PASSWORD_LENGTH) -> DataFrame:
    """One decision per request id: accepted, or the first reason it fails."""
    req = distinct_requests(requests).select(
        "request_id", "username", "password_length").withColumn("_name", lower_name("username"))
    taken = (accounts.select(lower_name("username").alias("_name")).distinct()
                               .withColumn("_held", F.lit(True)))
    short = length_reason(min_username_length, min_password_length)
    checked = req.join(taken, "_name", "left").withColumn("_short", short).withColumn(
        "_candidate", F.col("_short").isNull() & F.col("_held").isNull())
    first = (checked.filter("_candidate").groupBy("_name")
             .agg(F.min("request_id").alias("_first")))
    decided = checked.join(first, "_name", "left")
    reason = F.coalesce("_short", F.when(
        F.col("_held") | (F.col("request_id") != F.col("_first")), F.lit("taken")))
    return decided.select("request_id", "username", reason.isNull().alias("accepted"),
                          reason.alias("reason"))


def signup_accounts(requests: DataFrame, accounts: DataFrame,
                    namespace: str | None = None) -> DataFrame:
    """New accounts for accepted signups, ids after the largest stored id.

    ``uid`` is a name-based UUID of the request id under ``namespace`` (a fresh
    random one per run by default), so a retried task yields the same value.
    No password or hash is stored.
    """
    namespace = namespace or str(uuid.uuid4())
    accepted = validate_signups(requests, accounts).filter("accepted").select(
        "request_id", "username")
    numbered = assign_sequential_ids(accepted, ["request_id"], max_id(accounts))
    return numbered.select(
        "id", name_based_uuid(namespace, F.col("request_id").cast("string")).alias("uid"),
        "username")
