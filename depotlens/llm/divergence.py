"""Audit how the word use of each source differs within its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.tables import arrow_rows, save, tidy

# Lower-cases A-Z and turns every other ASCII byte but a-z into a blank.
LETTERS = bytes(byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte > 127 else 32 for byte in range(256))
# Entries of documents' counters that are added up at once.
ENTRIES = 400_000
# Sources and, about, terms that are compared in one step.
SOURCES, TERMS = 64, 8192


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that hold it, per language and source."""
    groups: dict[tuple[str, str], int] = {}
    at, terms, counts = [], [], []

    def add_up() -> pa.RecordBatch:
        table = pa.table({"group": pa.array(np.repeat(*np.array(at, np.int64).reshape(-1, 2).T)),
                          "term": pa.array(terms, pa.binary()), "count": pa.array(counts, pa.int64())})
        sums = table.group_by(["group", "term"]).aggregate([("count", "sum"), ("count", "count")])
        names, place = list(groups), sums["group"].combine_chunks()
        lang, source = (pa.array([name[k] for name in names], pa.string()).take(place) for k in (0, 1))
        columns = [sums[name].combine_chunks() for name in ("term", "count_sum", "count_count")]
        return pa.RecordBatch.from_arrays([lang, source, *columns], ["lang", "source", "term", "count", "docs"])

    for batch in batches:
        for lang, source, text in zip(*[column.to_pylist() for column in batch.columns[:2]], batch.column(2)):
            found = Counter(text.as_py().translate(LETTERS).split())
            at.append((groups.setdefault((lang, source), len(groups)), len(found)))
            terms += found
            counts += found.values()
            if len(terms) >= ENTRIES:
                yield add_up()
                at, terms, counts = [], [], []
    if terms:
        yield add_up()


def _share(count: str | Column, total: str | Column) -> Column:
    """Billionths of a smoothed total, at least 1, by long division, as a product could overflow."""
    rest, whole = (F.col(count) if isinstance(count, str) else count) + 1, F.lit(1)
    total = F.greatest(F.col(total) if isinstance(total, str) else total, F.lit(1))
    for unit in (1_000_000, 1000, 1):
        whole += F.call_function("div", rest * 1000, total) * unit
        rest = rest * 1000 % total
    return whole


def _difference(own: str, other: str) -> Column:
    return F.expr(f"({own} - {other}) * ({own} - {other}) div {other}")


def _compare_sources(table: pa.Table) -> pa.Table:
    """Summed differences of each two sources over the terms that one of a group has.

    A row without a term has what a source gives to terms that it lacks.
    """
    terms = pc.dictionary_encode(table["term"].combine_chunks())
    number, share, block = (table[name].to_numpy() for name in ("number", "share", "block"))
    rest = np.asarray(terms.is_null())
    sources, first = np.unique(number[rest], return_index=True)
    shares = np.repeat(share[rest][first][None], len(terms.dictionary), 0)
    shares[terms.indices.drop_null().to_numpy(), np.searchsorted(sources, number[~rest])] = share[~rest]
    blocks, out = block[rest][first], []
    for k, source in enumerate(sources):
        other = (blocks != blocks[k]) if blocks.min() < blocks.max() else sources != source
        theirs = shares[:, other]
        values = ((shares[:, k : k + 1] - theirs) ** 2 // theirs).sum(0)
        out.append((np.full(len(values), source), sources[other], values))
    own, others, values = (np.concatenate(column) for column in zip(*out))
    return pa.table({"lang": pa.repeat(table["lang"][0], len(own)), "number": own.astype(np.int64), "other": others.astype(np.int64),
                     "value": values.astype(np.int64), "seen": np.full(len(own), len(shares), np.int64)})


def _compare_pairs(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """The difference of each two sources of a language, over all kept terms."""
    buckets = F.expr(f"terms div {TERMS} + 1")
    with_terms = kept.join(sizes, ["lang", "source"]).select(
        "lang", "number", "blocks", "term", _share("count", F.col("size") + F.col("terms")).alias("share"),
        F.pmod(F.xxhash64("term"), buckets).alias("bucket"))
    without = sizes.select("lang", "number", "blocks", F.lit(None).cast("binary").alias("term"), F.col("rest").alias("share"),
                           F.explode(F.sequence(F.lit(0), buckets - 1)).alias("bucket"))
    rows = with_terms.unionByName(without).withColumn("block", F.expr(f"number div {SOURCES}"))
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("lang", "bucket", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"),
                       "block", "number", "term", "share")
    parts = rows.groupBy("lang", "bucket", "low", "high").applyInArrow(
        _compare_sources, "lang string, number long, other long, value long, seen long")
    sums = parts.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    others = sizes.select("lang", F.col("number").alias("other"), F.col("source").alias("item"), F.col("rest").alias("other_rest"))
    sums = sums.join(sizes, ["lang", "number"]).join(others, ["lang", "other"])
    unseen = (F.col("terms") - F.col("seen")) * _difference("rest", "other_rest")
    return sums.select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("value") + unseen).alias("value"))


@tidy
def audit_sources(docs: DataFrame, least_docs: int = 3, ranks: int = 200, text: str = "text", lang: str = "lang",
                  source: str = "source") -> DataFrame:
    """How each source's words differ from other sources and from the language.

    One pass over a text's bytes lower-cases A-Z and blanks all other ASCII
    characters; what remains between blanks are its terms. A language keeps
    the terms that at least ``least_docs`` of its documents hold. A group gives
    each of them 1 + floor(10**9 * (count + 1) / (total + kept terms)), and
    p differs from q by floor((p - q)**2 / q).

    Part ``pair`` ranks the other sources of the language by the sum over all
    kept terms (as q). Part ``term`` ranks, up to ``ranks``, the terms that a
    source uses more than its language (q) does. Equal values are ordered by
    ``item``. Missing texts, languages and sources count as empty ones, which
    form groups of their own; each repeated row counts. Long texts are counted
    whole. Other columns are ignored. A source without terms has only pairs, an
    empty table no rows. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    """
    filled = lambda name: F.coalesce(docs[name].cast("string"), F.lit(""))
    docs = docs.select(filled(lang).alias("lang"), filled(source).alias("source"), filled(text).cast("binary").alias("text"))
    with arrow_rows(docs.sparkSession, 500):
        found = docs.mapInArrow(_count_terms, "lang string, source string, term binary, count long, docs long")
        # Dealt by term once, for both sums; tasks have added up their own documents before.
        found = found.repartition("lang", "term").groupBy("lang", "source", "term").agg(
            F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        of_term = Window.partitionBy("lang", "term")
        kept = found.select("*", F.sum("docs").over(of_term).alias("all_docs"), F.sum("count").over(of_term).alias("all_count"),
                            (F.min("source").over(of_term) == F.col("source")).alias("first"))
        kept = save(kept.filter(F.col("all_docs") >= least_docs).drop("docs", "all_docs"), "kept-terms")

    languages = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("count").alias("lang_size"))
    sizes = docs.select("lang", "source").distinct().join(
        kept.groupBy("lang", "source").agg(F.sum("count").alias("size")), ["lang", "source"], "left").join(languages, "lang", "left")
    sizes = sizes.fillna(0, ["size", "terms", "lang_size"])
    of_lang = Window.partitionBy("lang")
    sizes = save(sizes.select(
        "*", (F.row_number().over(of_lang.orderBy("source")) - 1).cast("long").alias("number"),
        F.expr(f"(count(*) over (partition by lang) - 1) div {SOURCES} + 1").alias("blocks"),
        _share(F.lit(0), F.col("size") + F.col("terms")).alias("rest")), "source-sizes")

    pairs = _compare_pairs(kept, sizes)
    terms = kept.join(sizes, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
        _share("count", F.col("size") + F.col("terms")).alias("p"), _share("all_count", F.col("lang_size") + F.col("terms")).alias("q"))
    terms = terms.filter("p > q").select("lang", "source", "part", "item", _difference("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).filter(F.col("rank") <= ranks))
