"""An idempotent change log for streaming aggregates.

A stateful aggregation in update mode emits, per micro-batch, only the keys
whose values changed. Each batch's rows are written to their own
``batch_id`` partition of a Parquet table; a replayed batch (after a failure
or a restart) rewrites the same partition with the same rows, so nothing is
counted twice. The current table is the row of the highest ``batch_id`` per
key, which readers compute with one grouped aggregation.

Writing cost per batch is proportional to the keys that changed, not to the
whole result, so the result can span many sites and years of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Replace the change-log partition of ``batch_id`` with ``batch``."""
    (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def latest(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current value of every key: its row from the latest batch."""
    log = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]) \
        .select(*columns)
