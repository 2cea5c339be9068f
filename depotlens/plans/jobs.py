"""Jobs that build, publish and hand over the reports.

* ``sales_report_run``  - the daily sales job: fact, quarantine, every report
  as CSV, the mailed workbook as a bundle, and the mail digest.
* ``dashboard_refresh`` - load the dashboard export and publish its datasets.
* ``temperature_report`` - merge the logger folders and publish the sensor
  datasets.

Every output is written with overwrite to its own path, so rerunning with
the same parameters, or restarting after a stop midway, leaves the same
files with no duplicated or missing rows. Intermediate tables (the sales
fact, the merged readings) are written once and read back, which cuts the
lineage: a lost executor recomputes from the written table, not from the
raw sources, and every report reuses one fact.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date, timedelta
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.operators.relational import sort_rows
from depotlens.plans import dashboard, delivery, logistics, sales, sensors
from depotlens.session import checkpoint_root
from depotlens.sources.csv import find_logger_headers, read_csv, read_logger_folders, read_named_csv, write_csv
from depotlens.sources.publish import html_digest, write_datasets, write_report_bundle
from depotlens.sources.schemas import DASHBOARD_SALE, LOGGER_FILE
from depotlens.sources.tables import load_sales_tables, load_table

# The four reports of the mailed workbook, one dataset per sheet.
BUNDLE_REPORTS = ("daily_scorecard", "vehicle_day_period", "vehicle_yesterday", "terminal_yesterday")


def _default_root(spark: SparkSession, job: str, *settings: str) -> str:
    """A folder that is the same for each run of a job with the same input and
    parameters, so that a rerun replaces the outputs of the run before."""
    return f"{checkpoint_root(spark)}/{job}-{hashlib.sha256(repr(settings).encode()).hexdigest()[:12]}"


def _run_id(start: str, end: str, as_of: str) -> str:
    return f"period={start}_{end}/as_of={as_of}"


# --- sales ---------------------------------------------------------------------

def build_fact_table(spark: SparkSession, tables_dir: str, out_root: str, start: str = sales.PERIOD_START,
                     end: str = sales.PERIOD_END, refresh_since: str | None = None) -> DataFrame:
    """Write the period's sales fact (partitioned by date) and the
    quarantined sales beside it; return the fact read back.

    With ``refresh_since`` and a fact already under ``out_root``, only the
    dates from ``refresh_since`` on are recomputed (the late-arrival
    window), instead of the whole period. The periods built so far are kept
    beside the fact, and the window starts earlier where one is missing.
    """
    tables = load_sales_tables(spark, tables_dir)
    fact_path, periods_path = f"{out_root}/sales_fact", f"{out_root}/sales_fact_periods"
    period = spark.createDataFrame([(start, end)], "start string, end string")
    fact = sales.sales_fact(tables, start, end)

    def write_fact() -> None:
        if refresh_since is not None and _exists(spark, fact_path):
            since = min(max(refresh_since, start), _first_gap(spark, periods_path, start, end))
            sales.refresh_sales_fact(tables, fact_path, since, end)
            period.write.mode("append").parquet(periods_path)
        else:
            sales.write_sales_fact(fact, fact_path)
            period.write.mode("overwrite").parquet(periods_path)

    def write_quarantine() -> None:
        sales.sales_without_lines(tables, start, end).write.mode("overwrite").parquet(
            f"{out_root}/sales_without_lines")

    _run_together(write_fact, write_quarantine)
    # Read back with the declared schema: partition values are not re-inferred.
    written = spark.read.schema(fact.schema).parquet(fact_path).select(*sales.FACT_COLUMNS)
    return written.filter(F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def _first_gap(spark: SparkSession, periods_path: str, start: str, end: str) -> str:
    """The first date from ``start`` to ``end`` that no earlier run has built
    (ISO text), or ``9999-12-31``."""
    day, last = date.fromisoformat(start), date.fromisoformat(end)
    for row in spark.read.parquet(periods_path).orderBy("start").collect() if _exists(spark, periods_path) else []:
        if date.fromisoformat(row.start) <= day <= date.fromisoformat(row.end):
            day = date.fromisoformat(row.end) + timedelta(days=1)
    return day.isoformat() if day <= last else "9999-12-31"


def _run_together(*steps):
    """Run independent write steps as concurrent Spark jobs; return their
    results in order (the first failure is raised)."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset has been written at ``path`` (its success marker)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def sales_fact_refresh(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                       start: str = sales.PERIOD_START, end: str = sales.PERIOD_END,
                       late_days: int = 13) -> DataFrame:
    """Keep the fact table under ``out_root`` current: build it when absent,
    then rebuild only its last ``late_days`` dates (sales arrive up to 12
    days late) and return the whole fact read back, equal to a full build."""
    root = (out_root or _default_root(spark, "sales_fact_refresh", uuid.uuid4().hex)).rstrip("/")
    if not _exists(spark, f"{root}/sales_fact"):
        build_fact_table(spark, tables_dir, root, start, end)
    since = (date.fromisoformat(end) - timedelta(days=late_days - 1)).isoformat()
    return build_fact_table(spark, tables_dir, root, start, end, refresh_since=since)


def sales_fact_table(spark: SparkSession, tables_dir: str, out_root: str | None = None, start: str = sales.PERIOD_START,
                     end: str = sales.PERIOD_END) -> DataFrame:
    """Write the period's fact, partitioned by date, with the quarantined sales beside it; return the fact read back."""
    return build_fact_table(spark, tables_dir, (out_root or _default_root(spark, "sales_fact", tables_dir, start, end)).rstrip("/"), start, end)


def sales_without_lines_table(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                              start: str = sales.PERIOD_START, end: str = sales.PERIOD_END) -> DataFrame:
    """Write the quarantined sales where ``sales_fact_table`` puts the fact, and return them read back."""
    path = f"{(out_root or _default_root(spark, 'sales_fact', tables_dir, start, end)).rstrip('/')}/sales_without_lines"
    quarantined = sales.sales_without_lines(load_sales_tables(spark, tables_dir), start, end)
    quarantined.write.mode("overwrite").parquet(path)
    return spark.read.schema(quarantined.schema).parquet(path)


def publish_scorecard(spark: SparkSession, tables_dir: str, out_root: str | None = None, as_of: str = sales.AS_OF) -> DataFrame:
    """Work out the daily scorecard once and write it as a table, as CSV with a header and as the mail's HTML table.

    Returns the table, in ``<out_root>/table``; the others are in ``csv`` and ``mail``.
    """
    root = (out_root or _default_root(spark, "daily_scorecard", tables_dir, as_of)).rstrip("/")
    scorecard = sales.daily_scorecard(sales.sales_fact_from_tables(spark, tables_dir))
    scorecard.write.mode("overwrite").parquet(f"{root}/table")
    written = spark.read.schema(scorecard.schema).parquet(f"{root}/table")
    _run_together(lambda: write_csv(sort_rows(written, ["sale_date"]), f"{root}/csv"),
                  lambda: scorecard_digest(written, as_of).write.mode("overwrite").parquet(f"{root}/mail"))
    return written


def scorecard_digest(scorecard: DataFrame, as_of: str = sales.AS_OF) -> DataFrame:
    """The daily mail: subject and HTML table of the scorecard, one row per
    day of the period, in date order."""
    return html_digest(scorecard, ["sale_date"], f"Daily sales scorecard as of {as_of}")


def sales_report_run(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                     start: str = sales.PERIOD_START, end: str = sales.PERIOD_END,
                     as_of: str = sales.AS_OF, refresh_since: str | None = None) -> DataFrame:
    """Daily entry point of the sales reporting.

    Builds the fact once, writes every fact report as CSV (header, ``NA``
    for missing) under ``<out_root>/reports/<name>``, the four workbook
    reports as one bundle under ``<out_root>/bundle/<run>``, and the mail
    digest under ``<out_root>/digest``. Returns ``(report, rows)`` for the
    fact reports. On a daily schedule pass ``refresh_since`` (the first
    date late sales can still change) to rebuild only those fact dates.
    """
    root = (out_root or _default_root(spark, "sales_report_run", tables_dir, start, end, as_of)).rstrip("/")
    fact = build_fact_table(spark, tables_dir, root, start, end, refresh_since)
    reports = {name: sales.run_fact_report(name, fact, as_of) for name in sales.FACT_REPORTS}
    ordered = {name: sort_rows(df, sales.REPORT_ORDER[name]) for name, df in reports.items()}
    counts = _run_together(
        lambda: write_datasets(spark, ordered, f"{root}/reports", fmt="csv"),
        lambda: write_report_bundle(spark, {n: reports[n] for n in BUNDLE_REPORTS}, f"{root}/bundle",
                                    _run_id(start, end, as_of)),
        lambda: scorecard_digest(reports["daily_scorecard"], as_of).write.mode("overwrite")
        .parquet(f"{root}/digest"))[0]
    return counts


def report_bundle(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                  start: str = sales.PERIOD_START, end: str = sales.PERIOD_END,
                  as_of: str = sales.AS_OF) -> DataFrame:
    """Publish the four workbook reports as one named bundle for a run and
    return ``(report, rows)``. The fact is written once under ``out_root``
    and the four reports read it, instead of each recomputing the joins."""
    root = (out_root or _default_root(spark, "report_bundle", tables_dir, start, end, as_of)).rstrip("/")
    fact = build_fact_table(spark, tables_dir, root, start, end)
    reports = {n: sales.run_fact_report(n, fact, as_of) for n in BUNDLE_REPORTS}
    return write_report_bundle(spark, reports, f"{root}/bundle", _run_id(start, end, as_of))


def report_digest(spark: SparkSession, tables_dir: str, as_of: str = sales.AS_OF) -> DataFrame:
    """Subject and HTML body of the daily mail, from the scorecard."""
    fact = sales.sales_fact_from_tables(spark, tables_dir)
    return scorecard_digest(sales.daily_scorecard(fact), as_of)


# --- dashboard --------------------------------------------------------------------

def dashboard_sales_load(spark: SparkSession, export_path: str) -> DataFrame:
    """Read the dashboard's CSV export with its declared columns; ``NA``
    reads as missing and text is kept as written."""
    return read_csv(spark, export_path, DASHBOARD_SALE)


def dashboard_refresh(spark: SparkSession, export_path: str, out_root: str | None = None) -> DataFrame:
    """Load the export once, compute every dashboard dataset with its
    default parameters and write each under ``<out_root>/<name>``."""
    root = (out_root or _default_root(spark, "dashboard_refresh", export_path)).rstrip("/")
    loaded = dashboard_sales_load(spark, export_path)
    staged = f"{root}/dashboard_sale"
    loaded.write.mode("overwrite").parquet(staged)
    sales_rows = spark.read.parquet(staged)
    datasets = {name: fn(sales_rows) for name, fn in dashboard.DASHBOARD_DATASETS.items()}
    return write_datasets(spark, datasets, root)


# Columns of the dashboard's data and their headers in its CSV export.
EXPORT_HEADERS = {
    "customer_code": "CustomerCode", "sales_area": "Sales.Area.Name", "vreg_no": "VRegNo", "total_sales": "TotalSales",
    "refill_6kg": "Pro_Refill.6Kg", "refill_13kg": "Pro_Refill.13Kg", "refill_50kg": "Pro_Refill.50Kg",
    "outright_6kg": "Pro_Outright.6Kg", "outright_13kg": "Pro_Outright.13Kg", "outright_50kg": "Pro_Outright.50Kg",
}


def dashboard_export(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the dashboard's CSV export, a row per sale of the fact, under its own
    headers, and return it as loaded by these headers."""
    path = f"{(out_root or _default_root(spark, 'dashboard_export', tables_dir)).rstrip('/')}/export"
    sales_rows = logistics.sales_once(load_sales_tables(spark, tables_dir)).withColumns(
        {"customer_code": F.concat(F.lit("CU"), F.col("customer_id")), "sales_area": F.col("route_name"), "total_sales": F.col("units")})
    write_csv(sales_rows.select(*[F.col(name).alias(header) for name, header in EXPORT_HEADERS.items()]), path)
    return read_named_csv(spark, path, DASHBOARD_SALE, EXPORT_HEADERS)


# --- sensors -----------------------------------------------------------------------

def sensor_readings_merge(spark: SparkSession, logger_root: str, out_path: str | None = None) -> DataFrame:
    """Merge every site's logger files by column name; when ``out_path`` is
    given, write the merged table there (partitioned by site) and return it
    read back. Files lie in their site's folder, so each task reads few sites
    and writes them without moving readings between tasks."""
    merged = read_logger_folders(spark, logger_root)
    if out_path is None:
        return merged
    merged.write.mode("overwrite").partitionBy("site").parquet(out_path)
    # Read back with the declared schema so site names stay text, never
    # re-inferred as numbers or dates from the folder names.
    return spark.read.schema(merged.schema).parquet(out_path).select(*merged.columns)


def temperature_report(spark: SparkSession, logger_root: str, out_root: str | None = None,
                       comparison_days: int = sensors.COMPARISON_DAYS) -> DataFrame:
    """Merge the logger folders, then write site inventory, daily means,
    reading range, probe statistics, site comparison and chart series
    (whole range, all series) each under ``<out_root>/<name>``."""
    root = (out_root or _default_root(spark, "temperature_report", logger_root, str(comparison_days))).rstrip("/")
    readings = sensor_readings_merge(spark, logger_root, f"{root}/sensor_readings")
    daily_path = f"{root}/daily_means"
    daily_count = write_datasets(spark, {"daily_means": sensors.daily_means(readings)}, root)
    daily = spark.read.parquet(daily_path)
    others = {
        "site_inventory": sensors.site_inventory(readings),
        "reading_range": sensors.reading_range(readings),
        "probe_stats": sensors.probe_stats(readings),
        "site_comparison": sensors.site_comparison(daily, comparison_days),
        "temperature_series": sensors.temperature_series(daily, "0001-01-01", "9999-12-31"),
    }
    counts = write_datasets(spark, others, root)
    return daily_count.unionByName(counts).orderBy(F.col("report"))


def logger_files_import(spark: SparkSession, logger_root: str, out_root: str | None = None) -> DataFrame:
    """Load logger files laid out as ``site=<site>/source_file=<name>/`` and account for each.

    The merged readings are written to ``<out_root>/sensor_readings``. A file whose
    header lacks a column is not loaded: it is listed with what it lacks in
    ``<out_root>/rejected_files`` and has 0 readings in the result, which has a
    row per file with its first and last reading and the mean of each probe.
    """
    root, folders = (out_root or _default_root(spark, "logger_files_import", logger_root)).rstrip("/"), ("site", "source_file")
    headers = find_logger_headers(spark, logger_root, LOGGER_FILE, folders)
    lacks = F.array_compact(F.array(*[F.when(F.col(f"_p{k}").isNull(), field.name) for k, field in enumerate(LOGGER_FILE)]))
    headers = headers.withColumn("lacks", lacks)
    headers.filter(F.size("lacks") > 0).select(*folders, "lacks").write.mode("overwrite").parquet(f"{root}/rejected_files")
    merged = read_logger_folders(spark, logger_root, LOGGER_FILE, folders, headers=headers.filter(F.size("lacks") == 0))
    merged.write.mode("overwrite").parquet(f"{root}/sensor_readings")
    loaded = spark.read.schema(merged.schema).parquet(f"{root}/sensor_readings").groupBy(*folders).agg(
        F.count("*").alias("readings"), F.min("date_time").alias("first_reading"), F.max("date_time").alias("last_reading"),
        *[F.avg(probe).alias(f"{probe}_mean") for probe in sensors.PROBES])
    return headers.select(*folders).distinct().join(loaded, list(folders), "left").fillna(0, ["readings"])


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and read it back, so that later steps start from it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def probe_glitches_table(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the readings without their false values as ``sensor_readings``; return the false ones, written beside it."""
    root = (out_root or _default_root(spark, "probe_glitches", tables_dir)).rstrip("/")
    readings = load_table(spark, tables_dir, "sensor_reading")
    glitches = _write_and_read(sensors.probe_glitches(readings), f"{root}/probe_glitches")
    sensors.without_glitches(readings, glitches).write.mode("overwrite").parquet(f"{root}/sensor_readings")
    return glitches


def delivery_plan(spark: SparkSession, tables_dir: str, out_root: str | None = None, as_of: str = sales.AS_OF) -> DataFrame:
    """Plan trips to all customers who are due on ``as_of``; these are written first, as planning reads them twice."""
    root = (out_root or _default_root(spark, "delivery_plan", tables_dir, as_of)).rstrip("/")
    tables = load_sales_tables(spark, tables_dir)
    due = delivery.due_customers(logistics.customer_visit_frequency(tables, as_of), tables["outlet"], tables["terminal"])
    return delivery.plan_trips(_write_and_read(due, f"{root}/due_customers"))


def _daily_means_table(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Daily means written once, for reports that read them several times."""
    daily = sensors.daily_means(load_table(spark, tables_dir, "sensor_reading"))
    path = f"{_default_root(spark, job, tables_dir)}/daily_means"
    daily.write.mode("overwrite").parquet(path)
    return spark.read.schema(daily.schema).parquet(path)


def site_comparison_table(spark: SparkSession, tables_dir: str, n: int = sensors.COMPARISON_DAYS) -> DataFrame:
    """Sites side by side on the first site's first ``n`` dates."""
    return sensors.site_comparison(_daily_means_table(spark, tables_dir, "site_comparison"), n)


def site_comparison_wide_table(spark: SparkSession, tables_dir: str, n: int = sensors.COMPARISON_DAYS) -> DataFrame:
    """The site comparison with a column per site and probe."""
    return sensors.site_comparison_wide(_daily_means_table(spark, tables_dir, "site_comparison_wide"), n)
