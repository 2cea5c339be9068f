"""Jobs publish exactly what their queries return, and reruns replace."""

import datetime as dt
import os

from pyspark.sql import functions as F

from depotlens.plans import jobs, sales
from depotlens.session import checkpoint_root
from tests.sales_cases import sales_tables, write_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_sales_report_run_round_trip_and_rerun(spark, workdir):
    tables = sales_tables(spark)
    write_tables(spark, tables, f"{workdir}/tables")
    out = f"{workdir}/run"
    args = dict(start="2021-01-01", end="2021-06-30", as_of="2021-01-05")
    first = dict(jobs.sales_report_run(spark, f"{workdir}/tables", out, **args).collect())
    again = dict(jobs.sales_report_run(spark, f"{workdir}/tables", out, **args).collect())
    assert first == again and set(first) == set(sales.FACT_REPORTS)
    fact = sales.sales_fact(tables)
    card = sales.daily_scorecard(fact)
    written = spark.read.schema(card.schema).option("header", True).option("nullValue", "NA") \
        .csv(f"{out}/reports/daily_scorecard")
    assert _rows(written) == _rows(card)
    assert [r.sale_date for r in written.collect()] == sorted(r.sale_date for r in card.collect())
    bundle = f"{out}/bundle/period=2021-01-01_2021-06-30/as_of=2021-01-05"
    assert sorted(os.listdir(bundle)) == sorted(jobs.BUNDLE_REPORTS)
    assert _rows(spark.read.parquet(f"{bundle}/vehicle_yesterday")) == \
        _rows(sales.vehicle_yesterday(fact, "2021-01-05"))
    digest = spark.read.parquet(f"{out}/digest").first()
    assert digest.rows == 3 and digest.html.index("2021-01-04") < digest.html.index("2021-01-06")


def test_report_digest_lists_every_day_in_order(spark):
    card = sales.daily_scorecard(sales.sales_fact(sales_tables(spark)))
    digest = jobs.scorecard_digest(card, "2021-07-01").first()
    days = [r.sale_date.isoformat() for r in card.orderBy("sale_date").collect()]
    positions = [digest.html.index(f"<td>{d}</td>") for d in days]
    assert positions == sorted(positions) and digest.rows == len(days)
    assert digest.subject.endswith("2021-07-01") and digest.html.count("<tr>") == len(days) + 1


def test_refresh_follows_emptied_dates_and_wider_periods(spark, workdir):
    tables = sales_tables(spark)
    build = lambda name, **period: _rows(jobs.build_fact_table(spark, f"{workdir}/{name}", f"{workdir}/out", **period))
    write_tables(spark, tables, f"{workdir}/before")
    build("before", start="2021-01-05", end="2021-01-05")
    # A wider period is built in full, although the window starts late.
    wide = dict(start="2021-01-01", end="2021-06-30", refresh_since="2021-06-20")
    assert build("before", **wide) == _rows(sales.sales_fact(tables))
    tables["sale_order"] = tables["sale_order"].filter("sale_id != 4")
    write_tables(spark, tables, f"{workdir}/after")
    assert build("after", **(wide | {"refresh_since": "2021-01-05"})) == _rows(sales.sales_fact(tables))


def test_reruns_leave_one_set_of_outputs(spark, workdir):
    tables = sales_tables(spark)
    write_tables(spark, tables, f"{workdir}/tables")
    folders = lambda: sorted(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    card, fact = sales.daily_scorecard(sales.sales_fact(tables)), sales.sales_fact(tables)
    quarantined = sales.sales_without_lines(tables)
    for run in range(2):
        assert _rows(jobs.publish_scorecard(spark, f"{workdir}/tables")) == _rows(card)
        assert _rows(jobs.sales_fact_table(spark, f"{workdir}/tables")) == _rows(fact)
        assert _rows(jobs.sales_without_lines_table(spark, f"{workdir}/tables")) == _rows(quarantined)
        jobs.report_bundle(spark, f"{workdir}/tables")
        if run == 0:
            after_first = folders()
    assert folders() == after_first
    jobs.publish_scorecard(spark, f"{workdir}/tables", f"{workdir}/card")
    lines = sorted(r.value for r in spark.read.text(f"{workdir}/card/csv").collect())
    assert lines[-1].startswith("sale_date,visits,") and len(lines) == card.count() + 1
    assert spark.read.parquet(f"{workdir}/card/mail").first().rows == card.count()
