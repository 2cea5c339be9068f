from pyspark.sql import functions as F

from depotlens.functions import expressions as X


def test_ratio_half_even_whole_and_two_digits(spark):
    df = spark.createDataFrame([(5, 2), (7, 2), (-5, 2), (1015, 1000), (1025, 1000), (3, 0), (None, 2)],
                               "n long, d long")
    got = df.select(X.ratio_half_even("n", "d").alias("r0"), X.ratio_half_even("n", "d", 2).alias("r2")).collect()
    assert [r.r0 for r in got] == [2, 4, -2, 1, 1, None, None]
    assert [r.r2 for r in got] == [2.5, 3.5, -2.5, 1.02, 1.02, None, None]


def test_distinct_count_counts_missing_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "c string")
    assert df.agg(X.distinct_count("c")).first()[0] == 2


def test_full_name_keeps_blanks(spark):
    df = spark.createDataFrame([("A", None, "B"), (None, None, None), ("C ", "D", "E")], "f string, m string, l string")
    assert [r[0] for r in df.select(X.full_name("f", "m", "l")).collect()] == ["A  B", "  ", "C  D E"]


def test_band_gaps_are_missing(spark):
    df = spark.createDataFrame([(15.0,), (22.0,), (30.0,), (45.0,), (20.0,), (None,)], "v double")
    assert [r[0] for r in df.select(X.band("v")).collect()] == ["danger", None, "warning", "success", "danger",
                                                                None]


def test_size_code_normalises(spark):
    df = spark.createDataFrame([("13kg",), ("6KG ",), ("lop",), ("Rgt ",), (None,)], "s string")
    assert [r[0] for r in df.select(X.size_code("s")).collect()] == ["13KG", "6KG", "LOP", "RGT", None]


def test_strict_sum(spark):
    df = spark.createDataFrame([(1, 1), (2, None)], "k int, v long")
    got = dict(df.groupBy("k").agg(X.strict_sum("v")).collect())
    assert got == {1: 1, 2: None}
    assert spark.createDataFrame([], "v long").agg(X.strict_sum("v")).first()[0] == 0


def test_exact_mean_ties_round_to_even(spark):
    # 35.005 and 19.435 are exact ties at two digits.
    df = spark.createDataFrame([(35.0,), (35.01,), (19.43,), (19.44,)], "v double")
    row = df.agg(X.exact_mean(F.when(F.col("v") > 30, F.col("v"))).alias("high"),
                 X.exact_mean(F.when(F.col("v") < 30, F.col("v"))).alias("low")).first()
    assert (row.high, row.low) == (35.0, 19.44)


def test_calendar_columns(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2021-01-04 14:05:09' AS t")
    r = df.select(*[c.alias(n) for n, c in X.calendar_columns("t").items()]).first()
    assert (r.time_of_day, r.month_number, r.month_name, r.day_name, r.week_number) == \
        (14 * 3600 + 5 * 60 + 9, 1, "January", "Monday", 1)


def test_parse_timestamp_bad_text_is_missing(spark):
    df = spark.createDataFrame([("2021-03-01 00:15:32",), ("not a time",)], "s string")
    got = [r[0] for r in df.select(X.parse_timestamp("s")).collect()]
    assert got[1] is None and str(got[0]) == "2021-03-01 00:15:32"
