"""Daily sales totals kept current while sales arrive as a stream.

Sales reach the server up to days after they happen, so a date's row must
be revised whenever a late sale arrives. The stream holds one state row per
sale date (total units, outright units, visits) and no watermark, so no late
sale is ever dropped; the state stays as small as the number of dates.

Each arriving sale is turned into one row with its units already
multiplied by the number of fact rows it gets (one per loading of its trip
from a known terminal, at least one). Visits are then a plain count, which
a streaming aggregation can keep, instead of a distinct count.

The static side (per-sale units, trip copies, known outlets) is written
once to a work folder before the stream starts, so micro-batches join
against small prepared tables rather than re-aggregating the line tables.
Each micro-batch publishes only the dates it changed to an idempotent change
log (see ``changelog``). Progress and state live in the checkpoint folder:
a restart resumes from the last committed batch and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotlens.operators.relational import in_period
from depotlens.plans import sales
from depotlens.sources.schemas import SALE_ORDER
from depotlens.sources.tables import load_sales_tables
from depotlens.streaming.changelog import latest, write_changes

RESULT_COLUMNS = ("sale_date", "total_sales", "sold_outright", "visits")


def prepare_static_tables(spark: SparkSession, tables_dir: str, work_dir: str) -> dict[str, str]:
    """Write the per-sale units, per-trip fact copies and known outlets used
    by the stream; return their paths."""
    tables = load_sales_tables(spark, tables_dir)
    sold = sales.sale_sold_by_size(tables["sale_detail"], tables["product"])
    exch = sales.sale_exchanged_by_size(tables["sale_refill_exchange"], tables["product"])
    units = sold.join(exch, "sale_id", "left").select(
        "sale_id",
        (F.col("sold_6kg") + F.col("sold_13kg") + F.col("sold_50kg")).alias("units"),
        (F.col("sold_6kg") + F.col("sold_13kg") + F.col("sold_50kg")
         - F.coalesce(F.col("exch_6kg"), F.lit(0)) - F.coalesce(F.col("exch_13kg"), F.lit(0))
         - F.coalesce(F.col("exch_50kg"), F.lit(0))).alias("outright_units"))
    trips = sales.trip_dimension(tables["trip_planning"], tables["staff"], tables["vehicle"]).select("trip_id")
    copies = sales.trip_loading_terminals(trips, tables["stock_movement"], tables["terminal"]) \
        .select("trip_id", "fact_copies")
    outlets = tables["outlet"].select("customer_id")
    paths = {"units": f"{work_dir}/sale_units", "copies": f"{work_dir}/trip_copies",
             "outlets": f"{work_dir}/outlets"}
    units.write.mode("overwrite").parquet(paths["units"])
    copies.write.mode("overwrite").parquet(paths["copies"])
    outlets.write.mode("overwrite").parquet(paths["outlets"])
    return paths


def daily_totals_updates(orders: DataFrame, units: DataFrame, copies: DataFrame, outlets: DataFrame,
                         start: str = sales.PERIOD_START, end: str = sales.PERIOD_END) -> DataFrame:
    """Running per-date aggregation over a stream (or a table) of orders."""
    per_sale = (in_period(orders, "trans_time", start, end)
                .select("sale_id", "trip_id", "customer_id", "trans_time")
                .join(units, "sale_id")
                .join(copies, "trip_id")
                .join(outlets, "customer_id", "left_semi"))
    per_sale = per_sale.select(F.col("trans_time").cast("date").alias("sale_date"),
                               (F.col("units") * F.col("fact_copies")).alias("units"),
                               (F.col("outright_units") * F.col("fact_copies")).alias("outright_units"))
    return per_sale.groupBy("sale_date").agg(F.sum("units").cast("long").alias("total_sales"),
                                             F.sum("outright_units").cast("long").alias("sold_outright"),
                                             F.count(F.lit(1)).alias("visits"))


def start_daily_totals_stream(spark: SparkSession, orders_dir: str, tables_dir: str, work_dir: str,
                              output_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of sale orders arriving in
    ``orders_dir`` (any file layout readable by the glob ``orders_dir``).

    Each micro-batch appends the dates it changed to the change log in
    ``output_dir``; ``read_daily_totals`` gives the current table. With
    ``available_now`` the query processes what has arrived and stops.
    """
    paths = prepare_static_tables(spark, tables_dir, work_dir)
    orders = (spark.readStream.schema(SALE_ORDER)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(orders_dir))
    updates = daily_totals_updates(orders, spark.read.parquet(paths["units"]),
                                   spark.read.parquet(paths["copies"]), spark.read.parquet(paths["outlets"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.select(*RESULT_COLUMNS), batch_id, output_dir)

    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current per-date totals from the stream's change log."""
    return latest(spark, output_dir, ["sale_date"], RESULT_COLUMNS)
