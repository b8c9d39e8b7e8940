"""Signup requests decided as they arrive.

The stream keeps for each name the lowest request that may have it. A request that
arrives late with a lower id takes the name back, and only the two decisions that
this changes are written: the new holder's and the former one's. An accepted
request can be rejected later but not the other way round, so what stands for a
request is a rejection if there is one.

Each name gets its account in the first micro-batch that brings an acceptable
request for it. The account keeps its id from then on, whichever request holds
the name. A micro-batch retried after a failure finds the accounts it has added and
adds none twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from manaflow.functions.columns import lower_name, name_based_uuid
from manaflow.operators.keys import assign_sequential_ids, max_id
from manaflow.operators.signups import length_reason
from manaflow.sources.versioned import PartitionedLog
from manaflow.sources.warehouse import Warehouse
from manaflow.streaming.collection_stream import batch_key

SIGNUP = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("username", T.StringType()),
    T.StructField("password_length", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])
DECISION = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("username", T.StringType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType()),
    T.StructField("new_name", T.BooleanType()),
])
# Namespace of the uids of accounts that a stream adds; it tells them from earlier ones.
STREAMED = "6f0d6f52-3a55-4c35-9d0e-5b8f6c1a7e21"

#: Groups that requests which fail by themselves are dealt to.
REJECTED_GROUPS = 1024


def decision_log(wh: Warehouse) -> PartitionedLog:
    return PartitionedLog(wh.spark, wh.path("signup_decisions"), "batch", DECISION, T.StringType())


def _streamed_uid() -> Column:
    return name_based_uuid(STREAMED, lower_name("username"))


def streamed_accounts(wh: Warehouse) -> DataFrame:
    """Accounts that signup streams have added."""
    return wh.read("account").filter(F.col("uid") == _streamed_uid())


def latest_decisions(wh: Warehouse) -> DataFrame:
    """The standing decision of every request that has arrived."""
    return decision_log(wh).read().groupBy("request_id").agg(
        F.first("username").alias("username"), F.max("reason").alias("reason")).select(
        "request_id", "username", F.col("reason").isNull().alias("accepted"), "reason")


def _decisions(ids: list, names: list, accepted: list[bool], reasons: list, new_name: bool) -> pd.DataFrame:
    return pd.DataFrame({"request_id": ids, "username": names, "accepted": accepted, "reason": reasons,
                         "new_name": [a and new_name for a in accepted]})


def _decide(key: tuple, requests: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """New and changed decisions of the requests for one name; the state is the request that holds it."""
    holder = state.get if state.exists else None
    new_name = holder is None
    for batch in requests:
        # Names are many and their requests few, for which lists are much faster than operations on columns.
        ids, names = batch["request_id"].tolist(), batch["username"].tolist()
        if key[1]:  # fail by themselves and hold nothing
            yield _decisions(ids, names, [False] * len(ids), batch["reason"].tolist(), False)
            continue
        if holder is not None:
            ids.append(holder[0])
            names.append(holder[1])
        first = min(range(len(ids)), key=lambda k: (ids[k] != ids[k], ids[k]))
        lowest = (int(ids[first]), names[first])
        if holder == lowest:  # keeps the name, which has been decided before
            del ids[-1], names[-1]
        accepted = [k == first for k in range(len(ids))]
        yield _decisions(ids, names, accepted, [None if a else "taken" for a in accepted], new_name)
        holder = lowest
    if holder is not None:
        state.update(holder)


def signup_decisions(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """New and changed decisions of a stream of requests; ``accounts`` are those from before it."""
    taken = accounts.select(lower_name("username").alias("name")).distinct().withColumn("held", F.lit(True))
    reason = F.coalesce(length_reason(), F.when(F.col("held"), "taken"))
    judged = (requests.dropDuplicates(["request_id"]).withColumn("name", lower_name("username"))
              .join(taken, "name", "left").select("request_id", "username", "name", reason.alias("reason")))
    # Requests that fail by themselves are dealt out by their ids: one group each would take long, one in all a single task.
    fails = F.col("reason").isNotNull()
    dealt = F.pmod(F.xxhash64("request_id"), F.lit(REJECTED_GROUPS)).cast("string")
    return judged.withColumn("name", F.when(~fails, F.col("name"))).withColumn(
        "alone", F.when(fails, dealt).otherwise("")).groupBy("name", "alone").applyInPandasWithState(
        _decide, DECISION, "request_id long, username string", "append", GroupStateTimeout.NoTimeout)


def add_accounts(wh: Warehouse, decisions: DataFrame) -> None:
    """An account for each name that the decisions accept for the first time."""
    first = decisions.filter("new_name").groupBy(lower_name("username").alias("name")).agg(
        F.min(F.struct("request_id", "username")).alias("first")).select("first.*")
    accounts = wh.read("account")
    fresh = first.withColumn("uid", _streamed_uid()).join(accounts.select("uid"), "uid", "left_anti")
    numbered = assign_sequential_ids(fresh, ["request_id"], max_id(accounts))
    wh.append("account", numbered.withColumn("created_at", F.current_timestamp()))


def run_signup_stream(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Decide every signup file landed so far, then stop; returns standing decisions."""
    stream = (spark.readStream.schema(SIGNUP).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    earlier = wh.read("account").filter(~F.col("uid").eqNullSafe(_streamed_uid()))

    def apply(decisions: DataFrame, number: int) -> None:
        key = batch_key(spark, checkpoint, number)
        decision_log(wh).write(key, decisions)
        add_accounts(wh, decision_log(wh).version(key))

    query = (signup_decisions(stream, earlier).writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_decisions(wh)
