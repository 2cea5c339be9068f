"""Reading source tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
                  lower_bound: int | None = None, upper_bound: int | None = None,
                  num_partitions: int | None = None, properties: dict[str, str] | None = None,
                  fetch_size: int = 10_000) -> DataFrame:
    """Load a table, or the result of a query in parentheses with an alias,
    as a DataFrame.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that run in parallel on the executors
    instead of one connection streaming everything. Filters and column
    selections on the result are pushed into the database query.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
              .option("fetchsize", fetch_size))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
