"""Daily totals while sales, product lines and returned cylinders arrive as separate streams.

They may arrive in any order, so nothing can be looked up when a row comes.
Instead the rows of all three streams become parts of one sale: a date, units
sold, empties taken back. The stream adds these up by sale, with no
watermark, as a line can come long after its sale or before it. A sale is pending
until a line of a known product has arrived.

Each micro-batch publishes the sales that it changed to an idempotent change log.
Reading the totals takes each sale's latest row and adds up by date, so a
sale whose lines came late moves from the pending ones to the totals. State,
in the checkpoint folder, is a few numbers per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotlens.operators.relational import in_period
from depotlens.plans import sales
from depotlens.sources.schemas import TABLES
from depotlens.sources.tables import load_table
from depotlens.streaming.changelog import latest, write_changes

STREAMS = ("sale_order", "sale_detail", "sale_refill_exchange")
CYLINDERS = tuple(code for code, _ in sales.EXCHANGE_SIZES)
SALE_COLUMNS = ("sale_id", "sale_date", "copies", "lines", "sold", "returned")


def sale_parts(tables: dict[str, DataFrame], start: str = sales.PERIOD_START, end: str = sales.PERIOD_END) -> DataFrame:
    """What each sale, product line and returned cylinder adds to its sale.

    ``copies`` is how often the fact repeats the sale: once per loading of its trip,
    and 0 if its trip, driver, vehicle or customer is unknown.
    """
    trips = sales.trip_dimension(tables["trip_planning"], tables["staff"], tables["vehicle"]).select("trip_id")
    copies = sales.trip_loading_terminals(trips, tables["stock_movement"], tables["terminal"]).select("trip_id", "fact_copies")
    outlets = tables["outlet"].select("customer_id", F.lit(1).alias("known"))
    units = F.when(F.col("size_code").isin(*CYLINDERS), F.coalesce("quantity", F.lit(0))).otherwise(0)
    none = F.lit(0).cast("long")
    orders = in_period(tables["sale_order"], "trans_time", start, end).join(copies, "trip_id", "left").join(outlets, "customer_id", "left")
    orders = orders.select("sale_id", F.col("trans_time").cast("date").alias("sale_date"),
                           F.coalesce(F.col("fact_copies") * F.col("known"), none).alias("copies"),
                           none.alias("lines"), none.alias("sold"), none.alias("returned"))
    no_date = F.lit(None).cast("date")
    lines = tables["sale_detail"].join(F.broadcast(sales.product_sizes(tables["product"])), "material_code").select(
        "sale_id", no_date.alias("sale_date"), none.alias("copies"), F.lit(1).cast("long").alias("lines"), units.alias("sold"),
        none.alias("returned"))
    pool = sales.product_sizes(tables["product"], exchange_pool_only=True)
    returns = tables["sale_refill_exchange"].join(F.broadcast(pool), "material_code").select(
        "sale_id", no_date.alias("sale_date"), none.alias("copies"), none.alias("lines"), none.alias("sold"), units.alias("returned"))
    return orders.unionByName(lines).unionByName(returns)


def start_late_lines_stream(spark: SparkSession, incoming_dir: str, tables_dir: str, output_dir: str, checkpoint_dir: str,
                            files_per_batch: int = 4, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files that arrive in ``<incoming_dir>/<table>/<batch>/`` for each of ``STREAMS``.

    The other tables are read whole from ``tables_dir``. With ``available_now``
    the query processes what has arrived and stops.
    """
    tables = {name: load_table(spark, tables_dir, name) for name in
              ("product", "stock_movement", "terminal", "trip_planning", "staff", "vehicle", "outlet")}
    for name in STREAMS:
        tables[name] = spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", files_per_batch).parquet(
            f"{incoming_dir}/{name}/*")
    changed = sale_parts(tables).groupBy("sale_id").agg(
        F.max("sale_date").alias("sale_date"), *[F.sum(c).alias(c) for c in SALE_COLUMNS[2:]])
    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: write_changes(batch.select(*SALE_COLUMNS), batch_id, output_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_totals_with_pending(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per date: units, outright units and visits of complete sales, and how many are still pending."""
    arrived = latest(spark, output_dir, ["sale_id"], SALE_COLUMNS).filter("sale_date is not null and (lines = 0 or copies > 0)")
    complete = lambda value: F.coalesce(F.sum(F.when(F.col("lines") > 0, value)), F.lit(0)).cast("long")
    return arrived.groupBy("sale_date").agg(
        complete(F.col("sold") * F.col("copies")).alias("total_sales"),
        complete((F.col("sold") - F.col("returned")) * F.col("copies")).alias("sold_outright"),
        F.count_if(F.col("lines") > 0).alias("visits"), F.count_if(F.col("lines") == 0).alias("pending_sales"))
