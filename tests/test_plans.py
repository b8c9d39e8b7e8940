"""Physical plans stay inside the JVM and never pair every row with every row."""

import os

import pytest
from pyspark.sql import functions as F

from manaflow.operators import collection as CO
from manaflow.plans import collection_jobs as CJ
from manaflow.plans import feed_jobs as FJ
from manaflow.plans import load_jobs as LJ
from manaflow.plans import page_jobs as PJ
from manaflow.plans import quality_jobs as QJ
from manaflow.plans import sync_jobs as SJ

JOBS = [
    FJ.card_faces_job, FJ.card_type_tokens_job, FJ.type_vocabulary_job, FJ.feed_duplicate_ids_job,
    SJ.stale_sets_job, SJ.set_sync_status_job, QJ.dangling_keys_job, QJ.unmatched_part_rows_job,
    QJ.resolve_type_line_keys_job, QJ.incomplete_card_faces_job, LJ.load_cards_job,
    LJ.load_type_lines_job, PJ.scan_card_pages_job, PJ.page_chain_order_job,
    CJ.validate_collection_requests_job, CJ.apply_collection_deltas_job,
    CJ.encode_collection_payload_job, CJ.validate_signups_job,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_cross_join(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [k for k in FORBIDDEN if k in plan]


def test_feed_scan_reads_only_needed_columns(spark, data_dir):
    df = FJ.distinct_rarities_job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<rarity:string>" in plan


def test_a_user_with_most_requests_is_split_over_tasks(spark):
    """Once accounts are too large to broadcast, the hot user's partition is divided."""
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {key: spark.conf.get(key) for key in low}
    accounts = spark.range(500).select("id", F.concat(F.lit("user"), "id").alias("username"))
    requests = spark.range(20_000).select(F.col("id").alias("request_id"), F.when(
        F.col("id") % 3 > 0, "user7").otherwise(F.concat(F.lit("user"), F.col("id") % 500)).alias("username"))
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        found = CO.resolve_users(requests, accounts)
        assert found.filter("user_id = 7").count() > 13_000
        found.write.format("noop").mode("overwrite").save()
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
