import datetime as dt

from pyspark.sql import functions as F

from depotlens.operators import relational as R


def test_sorted_distinct_and_sort_rows(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (3,)], "v int")
    assert [r.v for r in R.sorted_distinct(df, "v").collect()] == [1, 3]
    assert [r.v for r in R.sort_rows(df, ["v"]).collect()] == [1, 3, 3, None]
    assert R.sort_rows(df, []).count() == 4


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1, 2.0)], "x int, t1 double")
    b = spark.createDataFrame([(3.0, 4)], "t1 double, x int")
    c = spark.createDataFrame([(5,)], "x int")
    got = sorted(map(tuple, R.union_by_name([a, b, c]).collect()), key=lambda r: r[0])
    assert got == [(1, 2.0), (4, 3.0), (5, None)]


def test_first_n_and_ordinal_index(spark):
    d = dt.date
    df = spark.createDataFrame([("A", d(2021, 3, 2)), ("A", d(2021, 3, 1)), ("A", d(2021, 3, 2)),
                                ("B", d(2021, 3, 5))], "site string, date date")
    got = R.first_n(df, ["site"], [F.col("date")], 2).groupBy("site").count().collect()
    assert dict(map(tuple, got)) == {"A": 2, "B": 1}
    idx = {(r.site, r.date, r.day_index) for r in R.ordinal_index(df, ["site"], "date", "day_index").collect()}
    assert idx == {("A", d(2021, 3, 1), 1), ("A", d(2021, 3, 2), 2), ("B", d(2021, 3, 5), 1)}


def test_rules_drop_missing_region_only_in_b(spark):
    df = spark.createDataFrame([("V", "Truck", None), ("V", "Truck", "Retail Shops"), ("V", "Truck", "North")],
                               "vreg_no string, vehicle_model string, region string")
    assert R.exclude_assets(df, "A").count() == 3
    assert [r.region for r in R.exclude_assets(df, "B").collect()] == ["North"]
    assert R.exclude_assets(df, "C").count() == 3
