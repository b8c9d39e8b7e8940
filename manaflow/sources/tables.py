"""Reading named Parquet tables from a folder, and appending to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """One stored table, ``<folder>/<name>.parquet``; a declared schema is optional."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def scan_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              **options: str) -> DataFrame:
    """A table or query of a SQL database read through Spark's JDBC connector.

    A ``query`` lets the database run joins and counts itself; a numeric
    ``partition_column`` with bounds splits a large table over many tasks.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                **options: str) -> None:
    """Append rows to a database table by column name through the JDBC connector."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
