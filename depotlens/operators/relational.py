"""Relational building blocks: vehicle rules, measure sets, windows, pivots.

Each function takes and returns a DataFrame and leaves the physical plan to
Catalyst. Aggregations are written so that Spark can combine partially on
the map side before shuffling, which keeps a hot key (one customer or one
product holding a large share of rows) from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.expressions import distinct_count, row_total

# --- market-vehicle rules ---------------------------------------------------

# The registration used for home deliveries, which are not market sales.
HOME_DELIVERY = "Home Delivery"
# The region of routes that serve the company's own retail shops.
RETAIL_SHOPS = "Retail Shops"

# Vehicle models dropped by each of the three market-vehicle rules, matched
# exactly (case matters). The three lists differ on purpose: rule C spells
# "Retailshop" with a small s, so model "RetailShop" passes it.
RULE_A_MODELS = ("Virtual", "virtual", "RetailShop", "RetailSHop", "STAFF")
RULE_B_MODELS = ("Virtual", "virtual", "STAFF")
RULE_C_MODELS = ("Virtual", "virtual", "Retailshop", "RetailSHop", "STAFF")


def rule_a_keeps(model: Column, vreg: Column) -> Column:
    """Rule A: no home delivery, no virtual, retail-shop or staff model."""
    return (vreg != F.lit(HOME_DELIVERY)) & ~model.isin(*RULE_A_MODELS)


def rule_b_keeps(model: Column, vreg: Column, region: Column | None = None) -> Column:
    """Rule B: no home delivery, no virtual or staff model and, per sale, no
    route in the retail-shop region (a missing region drops the row)."""
    keep = (vreg != F.lit(HOME_DELIVERY)) & ~model.isin(*RULE_B_MODELS)
    if region is not None:
        keep = keep & (region != F.lit(RETAIL_SHOPS))
    return keep


def rule_c_keeps(model: Column) -> Column:
    """Rule C: no virtual, retail-shop or staff model (home delivery stays)."""
    return ~model.isin(*RULE_C_MODELS)


def exclude_assets(df: DataFrame, rule: str) -> DataFrame:
    """Keep the fact rows of market vehicles under rule ``A``, ``B`` or ``C``.

    A missing value in a tested column drops the row.
    """
    model, vreg = F.col("vehicle_model"), F.col("vreg_no")
    if rule == "A":
        cond = rule_a_keeps(model, vreg)
    elif rule == "B":
        cond = rule_b_keeps(model, vreg, F.col("region"))
    elif rule == "C":
        cond = rule_c_keeps(model)
    else:
        raise ValueError(f"unknown vehicle rule {rule!r}")
    return df.filter(F.coalesce(cond, F.lit(False)))


# --- filters -----------------------------------------------------------------

def in_period(df: DataFrame, ts_col: str, start: str, end: str) -> DataFrame:
    """Rows whose timestamp falls on a date from ``start`` to ``end``
    inclusive, written as a half-open timestamp range so that it reaches
    the Parquet scan as a pushed filter. Missing timestamps drop."""
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return df.filter((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


def previous_day(df: DataFrame, as_of: str, date_col: str = "sale_date") -> DataFrame:
    """Rows dated the day before ``as_of``."""
    return df.filter(F.col(date_col) == F.date_sub(F.lit(as_of).cast("date"), 1))


def month_to_date(df: DataFrame, as_of: str, date_col: str = "sale_date") -> DataFrame:
    """Rows from the first day of yesterday's month up to yesterday."""
    yesterday = F.date_sub(F.lit(as_of).cast("date"), 1)
    return df.filter(F.col(date_col).between(F.trunc(yesterday, "month"), yesterday))


def min_duration(df: DataFrame, col: str = "time_in_market", seconds: int = 21600) -> DataFrame:
    """Keep rows whose duration is at least ``seconds`` (inclusive)."""
    return df.filter(F.col(col) >= seconds)


# --- measure sets ------------------------------------------------------------

REFILL_COLUMNS = ("refill_6kg", "refill_13kg", "refill_50kg")
OUTRIGHT_COLUMNS = ("outright_6kg", "outright_13kg", "outright_50kg")
UNIT_COLUMNS = REFILL_COLUMNS + OUTRIGHT_COLUMNS


def activity_measures() -> list[Column]:
    """Distinct routes, trips and sales of a group (missing counts once)."""
    return [distinct_count("route_name").alias("routes_served"),
            distinct_count("trip_id").alias("trips"),
            distinct_count("sale_id").alias("visits")]


def unit_measures() -> list[Column]:
    """Sums of the six unit columns."""
    return [F.sum(c).alias(c) for c in UNIT_COLUMNS]


def span_measures() -> list[Column]:
    """Earliest and latest selling time of day of a group."""
    return [F.min("time_of_day").alias("time_start"), F.max("time_of_day").alias("time_end")]


def standard_report(df: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Group by ``keys`` and compute the standard measure set: activity,
    units, total sales and the selling-time span, then any ``extra``
    aggregates."""
    measures = [*activity_measures(), *unit_measures(), *span_measures()]
    out = df.groupBy(*keys).agg(*measures, *extra)
    extra_names = out.columns[len(keys) + len(measures):]
    return out.select(*keys, "routes_served", "trips", "visits", *UNIT_COLUMNS,
                      row_total(UNIT_COLUMNS).alias("total_sales"), "time_start", "time_end",
                      (F.col("time_end") - F.col("time_start")).cast("int").alias("time_in_market"),
                      *extra_names)


# --- windows -----------------------------------------------------------------

def running_sum(df: DataFrame, partition: Sequence[str], order: Sequence[Column], col: str,
                name: str = "running_total") -> DataFrame:
    """Cumulative sum in a row frame: each row adds itself to all earlier
    rows of its partition, ties never merged."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    return df.withColumn(name, F.sum(col).over(w))


def share_of_total(df: DataFrame, col: str, name: str = "share") -> DataFrame:
    """Each row's share of the column total.

    The total is a scalar subquery: a global aggregate that combines
    partial sums from every partition and is evaluated once.
    """
    total = df.agg(F.sum(col)).scalar()
    return df.withColumn(name, F.col(col) / total)


def ordinal_index(df: DataFrame, partition: Sequence[str], order_col: str, name: str) -> DataFrame:
    """Rank of each row's value among the sorted distinct values of its
    partition, from 1."""
    w = Window.partitionBy(*partition).orderBy(F.col(order_col).asc())
    return df.withColumn(name, F.dense_rank().over(w).cast("int"))


def first_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each partition in the given order."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def page(df: DataFrame, order: Sequence[Column], number: int, size: int = 25,
         name: str = "row_number") -> DataFrame:
    """One numbered page of the sorted rows.

    Only the first ``number * size`` rows are ever ranked: Spark keeps a
    bounded top-k per partition and merges them, so no task sorts all rows.
    """
    top = df.orderBy(*order).limit(number * size)
    w = Window.orderBy(*order)
    numbered = top.withColumn(name, F.row_number().over(w).cast("long"))
    return numbered.filter(F.col(name) > (number - 1) * size)


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order rows by ``keys`` ascending with missing values last. Meant for
    the sink only (a distributed range sort); nothing upstream relies on
    row order. With no keys the rows are returned as they are."""
    if not keys:
        return df
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def sorted_distinct(df: DataFrame, col: str) -> DataFrame:
    """The distinct non-missing values of a column, in ascending order."""
    return df.select(col).dropna().distinct().orderBy(col)


# --- reshaping ---------------------------------------------------------------

def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name_col: str,
            value_col: str) -> DataFrame:
    """One row per id and listed column: ``(ids..., name, value)``."""
    return df.unpivot(list(ids), list(cols), name_col, value_col)


def pivot_counts(df: DataFrame, row_col: str, col_col: str, row_total_flag: str, col_total_flag: str,
                 count_name: str = "rows") -> DataFrame:
    """Long-form cross-tab of row counts with margins.

    ``cube`` yields the cells, one total per row value and one per column
    value; ``grouping`` tells a margin from a real missing value.
    ``col_total_flag`` is true on rows that total over all column values (the
    column value is then missing), and likewise for rows. The grand total is
    a plain count, so an empty table has one too.
    """
    row_total, col_total = F.grouping(row_col) == 1, F.grouping(col_col) == 1
    out = df.cube(row_col, col_col).agg(row_total.alias(row_total_flag), col_total.alias(col_total_flag),
                                        F.count(F.lit(1)).alias(count_name))
    missing = [F.lit(None).cast(df.schema[c].dataType).alias(c) for c in (row_col, col_col)]
    total = df.agg(F.count(F.lit(1)).alias(count_name)).select(
        *missing, F.lit(True).alias(row_total_flag), F.lit(True).alias(col_total_flag), count_name)
    return out.filter(~(F.col(row_total_flag) & F.col(col_total_flag))).unionByName(total)


def with_total_row(df: DataFrame, label_col: str, label: str, sum_cols: Sequence[str]) -> DataFrame:
    """Append one grand-total row: ``label`` in ``label_col``, the sum of each
    of ``sum_cols`` (missing values skipped, 0 over no rows) and missing
    elsewhere."""
    total = df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(df.schema[c].dataType).alias(c)
                     for c in sum_cols])
    total = total.withColumn(label_col, F.lit(label))
    for field in df.schema.fields:
        if field.name not in total.columns:
            total = total.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df.unionByName(total.select(*df.columns))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames matching columns by name; absent columns become missing
    and repeated rows stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
