"""Publishing reports: named datasets, bundles and an HTML mail digest."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotlens.sources.csv import NA, write_csv

COUNTS_SCHEMA = T.StructType([T.StructField("report", T.StringType(), False),
                              T.StructField("rows", T.LongType(), False)])


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write one dataset (replacing earlier output) and return its row count.

    The count is observed while the rows are written (an ``Observation``
    metric), so no second pass over the output is needed.
    """
    observed = Observation(f"rows:{path}")
    out = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        write_csv(out, path)
    else:
        out.write.mode("overwrite").format(fmt).save(path)
    return int(observed.get["rows"])


def write_datasets(spark: SparkSession, datasets: Mapping[str, DataFrame], root: str,
                   fmt: str = "parquet", parallel_jobs: int = 8) -> DataFrame:
    """Write each named dataset to ``<root>/<name>`` and return a
    ``(report, rows)`` table.

    Datasets are independent, so up to ``parallel_jobs`` writes are
    submitted at once and share the executors. Rerunning replaces every
    output, so a job restarted after a stop ends with the same files and no
    duplicates.
    """
    base = root.rstrip("/")
    names = list(datasets)
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        counts = list(pool.map(lambda n: write_dataset(datasets[n], f"{base}/{n}", fmt), names))
    return spark.createDataFrame(list(zip(names, counts)), COUNTS_SCHEMA)


def write_report_bundle(spark: SparkSession, reports: Mapping[str, DataFrame], root: str, run_id: str,
                        fmt: str = "parquet") -> DataFrame:
    """Publish several reports together as one named bundle of datasets
    under ``<root>/<run_id>/`` (the workbook of the daily mail, one dataset
    per sheet). A dataset with no rows is still written with its columns.
    Rerunning the same run replaces the bundle."""
    return write_datasets(spark, reports, f"{root.rstrip('/')}/{run_id}", fmt)


def _escape(c: Column) -> Column:
    """HTML-escape text."""
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def html_digest(df: DataFrame, order_by: Sequence[str], subject: str | Callable[[Column], Column],
                group_by: Sequence[str] = (), na: str = NA) -> DataFrame:
    """Render a report as mail digests: one ``(subject, html, rows)`` row per
    group (one row overall without ``group_by``), the html being an escaped
    table of the group's rows sorted by ``order_by``.

    Meant for mail-sized reports such as the daily scorecard, whose groups
    hold one row per day; each group's rows are gathered in one task.
    """
    cols = [c for c in df.columns if c not in group_by]
    cells = [F.concat(F.lit("<td>"), F.coalesce(_escape(F.col(c).cast("string")), F.lit(na)), F.lit("</td>"))
             for c in cols]
    row_html = F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))
    header = "<tr>" + "".join(f"<th>{c}</th>" for c in cols) + "</tr>"
    keyed = df.select(*group_by, F.struct(*[F.col(c) for c in order_by], row_html.alias("_html")).alias("_r"))
    grouped = keyed.groupBy(*group_by).agg(F.sort_array(F.collect_list("_r")).alias("_rows"))
    body = F.array_join(F.transform(F.col("_rows"), lambda r: r["_html"]), "\n")
    html = F.concat(F.lit('<table border="1">\n' + header + "\n"), body, F.lit("\n</table>"))
    subj = F.lit(subject) if isinstance(subject, str) else subject(F.struct(*[F.col(g) for g in group_by]))
    return grouped.select(*group_by, subj.alias("subject"), html.alias("html"),
                          F.size("_rows").cast("long").alias("rows"))
