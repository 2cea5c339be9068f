import datetime as dt

from depotlens.plans import sales
from depotlens.streaming.daily_totals import read_daily_totals, start_daily_totals_stream
from depotlens.streaming.late_lines import STREAMS, read_totals_with_pending, start_late_lines_stream
from tests.sales_cases import sales_tables, write_tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_daily_totals_stream_with_late_sale_and_restart(spark, workdir):
    tables = sales_tables(spark)
    write_tables(spark, tables, f"{workdir}/tables")
    orders = tables["sale_order"]
    # Sale 3 arrives five days late, after the restart.
    orders.filter("sale_id <> 3").write.parquet(f"{workdir}/in/batch_000")
    args = dict(tables_dir=f"{workdir}/tables", work_dir=f"{workdir}/static", output_dir=f"{workdir}/out",
                checkpoint_dir=f"{workdir}/ckpt")
    start_daily_totals_stream(spark, f"{workdir}/in/batch_*", **args).awaitTermination()
    first = dict((r.sale_date, r.visits) for r in read_daily_totals(spark, args["output_dir"]).collect())
    assert first[dt.date(2021, 1, 4)] == 2
    orders.filter("sale_id = 3").write.parquet(f"{workdir}/in/batch_001")
    start_daily_totals_stream(spark, f"{workdir}/in/batch_*", **args).awaitTermination()
    start_daily_totals_stream(spark, f"{workdir}/in/batch_*", **args).awaitTermination()
    expected = sales.daily_totals(sales.sales_fact(tables))
    assert _rows(read_daily_totals(spark, args["output_dir"])) == _rows(expected)


def test_change_log_replay_is_idempotent(spark, workdir):
    from depotlens.streaming.changelog import latest, write_changes

    path = f"{workdir}/log"
    write_changes(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long"), 0, path)
    write_changes(spark.createDataFrame([("a", 5)], "k string, v long"), 1, path)
    # Batch 1 is replayed after a failure: same partition, same rows.
    write_changes(spark.createDataFrame([("a", 5)], "k string, v long"), 1, path)
    assert sorted(map(tuple, latest(spark, path, ["k"], ["k", "v"]).collect())) == [("a", 5), ("b", 2)]
    assert spark.read.parquet(path).count() == 3


def test_pending_sale_counts_once_its_lines_arrive(spark, workdir):
    tables = sales_tables(spark)
    write_tables(spark, tables, f"{workdir}/tables")
    args = dict(incoming_dir=f"{workdir}/in", tables_dir=f"{workdir}/tables", output_dir=f"{workdir}/out", checkpoint_dir=f"{workdir}/ckpt")

    def arrive(batch, **conditions):
        for name in STREAMS:
            tables[name].filter(conditions.get(name, "false")).write.parquet(f"{workdir}/in/{name}/{batch}")
        start_late_lines_stream(spark, **args).awaitTermination()
        return {r.sale_date.day: tuple(r)[1:] for r in read_totals_with_pending(spark, args["output_dir"]).collect()}

    # Sale 1 comes with one of its lines, sale 2 without any, and sale 4's line and sale 3's returns before their sales.
    first = arrive("a", sale_order="sale_id in (1, 2)", sale_detail="sale_id = 4 or material_code = 130", sale_refill_exchange="sale_id = 3")
    assert first == {4: (1, 1, 1, 1)}
    last = arrive("b", sale_order="sale_id > 2", sale_detail="sale_id != 4 and material_code != 130", sale_refill_exchange="sale_id = 1")
    assert last == {4: (7, 2, 3, 0), 5: (10, 10, 1, 1), 6: (1, 1, 1, 0)}
    start_late_lines_stream(spark, **args).awaitTermination()
    assert {r.sale_date.day: tuple(r)[1:] for r in read_totals_with_pending(spark, args["output_dir"]).collect()} == last
