"""Allow and block rules for URLs, matched by a sorted sweep over reversed hosts.

A host is written with its labels reversed (``com.example.www.``), so that a
rule for a host and its subdomains covers one interval of keys, and intervals
nest or are apart. Rules become two events each: where an interval starts and
where it ends, carrying the stack of rules active from there on. URLs and
events are sorted together, range by range, and each URL takes the stack of
the last event before it. A host with very many pages spreads over ranges,
as page ids are part of the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manaflow.llm.staging import shuffle_partitions, stage
from manaflow.sources.tables import scan_table

#: (host, path, verdict); a path starts with a slash.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

URL_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id,
         CASE WHEN contains(url, '://')
              THEN regexp_extract(substr(url, strpos(url, '://') + 3), '^([^/?#]*)([^?#]*)', 1) ELSE '' END AS raw_host,
         CASE WHEN contains(url, '://')
              THEN regexp_extract(substr(url, strpos(url, '://') + 3), '^([^/?#]*)([^?#]*)', 2) ELSE '' END AS path
  FROM pages),
hosts AS (
  SELECT page_id, path,
         translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM parts),
judged AS (
  SELECT *, CASE
    WHEN (host = 'example.net' OR host LIKE '%.example.net') AND path LIKE '/en/%' THEN 'example.net/en/'
    WHEN (host = 'example.com' OR host LIKE '%.example.com') AND path LIKE '/de/%' THEN 'example.com/de/'
    WHEN (host = 'org' OR host LIKE '%.org') AND path LIKE '/fr/%' THEN 'org/fr/'
    WHEN (host = 'net' OR host LIKE '%.net') AND path LIKE '/%' THEN 'net/' END AS rule
  FROM hosts)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM judged
"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]", -1)), "."), F.lit("."))


def _events(rules: DataFrame) -> DataFrame:
    """Two rows for each host with rules: its interval's start and end, with the rules active after each."""
    rule = rules.dropna(subset=["host", "path", "verdict"]).dropDuplicates(["host", "path"]).select(
        reversed_host(F.col("host")).alias("above"),
        F.struct((-F.length("host") - F.length("path")).alias("order"), F.length("host").alias("depth"), "path",
                 F.concat("host", "path").alias("rule"), "verdict").alias("active"))
    labels = F.split("key", "[.]", -1)
    ancestors = F.transform(F.sequence(F.lit(1), F.size(labels) - 1),
                            lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))
    keys = rule.select(F.col("above").alias("key")).distinct()
    nested = keys.select("key", F.explode(ancestors).alias("above")).join(rule, "above")
    stacks = nested.groupBy("key").agg(
        F.sort_array(F.collect_list("active")).alias("inside"),
        F.sort_array(F.collect_list(F.when(F.col("above") != F.col("key"), F.col("active")))).alias("after"))
    end = F.concat(F.substring("key", F.lit(1), F.length("key") - 1), F.lit("/"))  # the byte after the dot
    return stacks.select(F.inline(F.array(F.struct(F.col("key"), F.col("inside").alias("stack")),
                                          F.struct(end.alias("key"), F.col("after").alias("stack")))))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Each row's ``page_id`` with host, path, deciding rule and verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains where the URL's path starts with the rule's path; of those that
    fit, the one of most characters wins, then that of the smaller path. Rules with
    nulls are left out; of rules for the same host and path one is kept.

    A URL that is null or has no ``://`` has an empty host and path. Without a
    fitting rule, ``rule`` is null and the verdict is ``default``. Repeated rows
    and null ids are judged like any others; other columns are ignored.
    """
    urls = pages.select("page_id", url_host(F.coalesce("url", F.lit(""))).alias("host"),
                        url_path(F.coalesce("url", F.lit(""))).alias("path"))
    urls = urls.withColumn("key", reversed_host(F.col("host"))).withColumn("is_url", F.lit(True))
    events = _events(rules).withColumn("is_url", F.lit(False))
    ranges = (urls.unionByName(events, allowMissingColumns=True)
              .repartitionByRange(shuffle_partitions(spark), "key", "is_url", "page_id")
              .withColumn("part", F.spark_partition_id()))
    swept = stage(spark, ranges, "url-ranges")

    # One row for each range: the stack that earlier ranges leave to it.
    last = swept.groupBy("part").agg(
        F.max_by("stack", F.when(~F.col("is_url"), F.col("key"))).alias("left"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("part", F.last("left", ignorenulls=True).over(before).alias("carried"))

    so_far = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    active = F.coalesce(F.last("stack", ignorenulls=True).over(so_far), F.col("carried"))
    fits = F.filter("active", lambda r: F.col("path").startswith(r["path"]))
    return (swept.join(F.broadcast(carried), "part").withColumn("active", active).filter("is_url")
            .withColumn("winner", F.get(fits, F.lit(0)))
            .select("page_id", "host", "path", F.col("winner.rule").alias("rule"),
                    F.coalesce("winner.verdict", F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(spark, scan_table(spark, folder, "pages"), rules)
