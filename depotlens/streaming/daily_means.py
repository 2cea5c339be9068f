"""Per-site daily probe means kept current while readings arrive as a stream.

Logger files are appended to as the day goes on and some rows reach the
store after later readings. The stream keeps, per site and date, the
additive partials of the batch computation (row count, and per probe the
count and exact decimal sum); a late row simply adds to its day, which is
then republished through an idempotent change log holding only the
site-days each batch changed (see ``changelog``). No watermark is set, so
no late row is dropped; the state has one row per site-day. Progress and
state live in the checkpoint folder, so a restart continues without counting
a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from depotlens.plans.sensors import daily_partials, means_from_partials
from depotlens.sources.schemas import SENSOR_READING
from depotlens.streaming.changelog import latest, write_changes


def start_daily_means_stream(spark: SparkSession, readings_dir: str, output_dir: str, checkpoint_dir: str,
                             files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of readings arriving in
    ``readings_dir``; each micro-batch logs the daily means of the site-days
    it changed in ``output_dir``, read with ``read_daily_means``."""
    readings = (spark.readStream.schema(SENSOR_READING)
                .option("maxFilesPerTrigger", files_per_batch)
                .parquet(readings_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(means_from_partials(batch), batch_id, output_dir)

    writer = (daily_partials(readings).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_means(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current daily means of every site-day from the change log."""
    return latest(spark, output_dir, ["site", "date"], ["site", "month", "date", "temperature1", "temperature2"])
