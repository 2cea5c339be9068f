"""Split a corpus into shards of near equal size along its metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.tables import save, tidy

# A position along a dimension has 18 bits, followed by 18 random ones that
# keep equal positions apart. Medians are found 12 bits at a time.
BITS, STEP = 18, 12
# Copies of a text stay in one shard unless they fill more than this part of it.
LARGEST_PART = 50
# Rows of a shard are numbered in so many parts at once.
PARTS = 256


def _cuts(rows: DataFrame, wanted: dict[int, float]) -> dict[int, int]:
    """For each node, the key below which its rows hold the wanted bytes."""
    prefixes = {node: 0 for node in wanted}
    for shift in range(2 * BITS - STEP, -1, -STEP):
        state = rows.sparkSession.createDataFrame(
            [(node, prefixes[node], wanted[node]) for node in wanted], "node int, prefix long, wanted double")
        part = F.shiftright("key", shift)
        inside = rows.join(F.broadcast(state), "node").filter(F.shiftright("key", shift + STEP) == F.col("prefix"))
        sums = inside.groupBy("node", part.alias("part")).agg(F.sum("bytes").alias("sum"), F.first("wanted").alias("wanted"))
        running = F.sum("sum").over(Window.partitionBy("node").orderBy("part"))
        found = sums.withColumn("end", running).groupBy("node").agg(
            F.min_by(F.struct("part", "sum", "end"), F.when(F.col("end") >= F.col("wanted"), F.col("part"))).alias("cut"),
            F.max("part").alias("last"), F.max("end").alias("all"))
        for row in found.collect():
            if row.cut is None or row.cut.end < wanted[row.node]:  # rounding at the very end
                prefixes[row.node], before, size = row.last, row["all"], 0
            else:
                prefixes[row.node], before, size = row.cut.part, row.cut.end - row.cut.sum, row.cut.sum
            wanted[row.node] -= before
            if shift == 0 and 2 * wanted[row.node] > size:
                prefixes[row.node] += 1  # the rows on the cut are closer to the left side
    return prefixes


@tidy
def assign_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int | None = None,
                  target_bytes: int = 256 << 20, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Divide documents into shards with a k-d tree over their metadata.

    Each node of the tree is cut at the weighted median of the dimension along
    which it is widest, in proportion to the shards on either side, until
    every leaf is one shard of about ``target_bytes``, or there are ``shards``.
    A document weighs the bytes of its text and 8 more. Numeric dimensions
    keep their order; others are ordered by a hash, so equal values stay
    together. Copies of a text share the place of one of them.

    Missing values lie at 0; a missing text has no bytes. Other columns are
    ignored; rows that repeat an id are placed each. Returns ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``, which numbers the
    rows of a shard from 0.
    """
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    kinds = dict(docs.select(*[column.alias(name) for name, column in dimensions.items()]).dtypes)
    places = [F.coalesce(column.cast("double") if kinds[name] in numeric else
                         F.pmod(F.xxhash64(column), F.lit(1 << 20)).cast("double"), F.lit(0.0)).alias(f"d{k}")
              for k, (name, column) in enumerate(dimensions.items())]
    names = [f"d{k}" for k in range(len(places))]
    content = F.coalesce(docs[text], F.lit(""))
    rows = save(docs.select(
        docs[id].alias("doc_id"), (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("copy"), *places), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    part_bytes = max(1, total // (shards * LARGEST_PART))

    # Copies move as one, but in parts where they are too many for a shard.
    copies = rows.groupBy("copy").agg(F.sum("size").alias("bytes"), *[F.min(name).alias(name) for name in names])
    copies = save(copies.withColumn("parts", F.ceil(F.col("bytes") / part_bytes)), "copies")
    part = F.when(F.col("bytes") > F.greatest("size", F.lit(part_bytes)), F.pmod(F.xxhash64("doc_id"), "parts")).otherwise(0)
    rows = save(rows.drop(*names).join(copies, "copy").withColumn("part", part).drop("bytes", "parts"), "placed-rows")
    units = rows.groupBy("copy", "part").agg(F.sum("size").alias("bytes"), *[F.first(name).alias(name) for name in names])
    units = save(units.withColumn("node", F.lit(0)), "units")

    ranges = units.agg(*[F.struct(F.min(name), F.max(name)) for name in names]).first()
    leaves = {0: (0, shards)}  # node: its first shard and how many it has
    while any(count > 1 for _, count in leaves.values()):
        widths = units.groupBy("node").agg(*[F.min(n).alias(f"low_{n}") for n in names],
                                           *[F.max(n).alias(f"high_{n}") for n in names], F.sum("bytes").alias("bytes"))
        plan, wanted, following = [], {}, {}
        for row in widths.collect():
            first, count = leaves[row.node]
            spread = {n: (row[f"high_{n}"] - row[f"low_{n}"]) / ((r[1] - r[0]) or 1) for n, r in zip(names, ranges)}
            widest = max(names, key=spread.get)
            low, high = row[f"low_{widest}"], row[f"high_{widest}"]
            plan.append((row.node, names.index(widest), low, ((1 << BITS) - 1) / ((high - low) or 1)))
            if count > 1:
                wanted[row.node] = row.bytes * (count // 2) / count
        if not wanted:
            break
        plan = units.sparkSession.createDataFrame(plan, "node int, widest int, low double, scale double")
        value = F.element_at(F.array(*names), F.col("widest") + 1)
        position = F.floor((value - F.col("low")) * F.col("scale")).cast("long")
        key = F.shiftleft(position, BITS) + F.pmod(F.xxhash64("copy", "part"), F.lit(1 << BITS))
        keyed = save(units.join(F.broadcast(plan), "node").withColumn("key", key).drop("widest", "low", "scale"), "keys")
        cuts = _cuts(keyed, wanted)
        moves = []
        for node, (first, count) in leaves.items():
            left = count // 2
            following[2 * node + 1] = (first, left or count)
            if left:
                following[2 * node + 2] = (first + left, count - left)
            moves.append((node, cuts.get(node, 1 << (2 * BITS + 1))))
        moves = units.sparkSession.createDataFrame(moves, "node int, cut long")
        side = F.when(F.col("key") < F.col("cut"), 1).otherwise(2)
        units = save(keyed.join(F.broadcast(moves), "node").withColumn("node", 2 * F.col("node") + side).drop("key", "cut"),
                     "units")
        leaves = following

    names_of = units.sparkSession.createDataFrame([(n, first) for n, (first, _) in leaves.items()], "node int, shard int")
    placed = units.select("copy", "part", "node").join(F.broadcast(names_of), "node").drop("node")
    placed = save(rows.join(placed, ["copy", "part"]).select("doc_id", "size", "text_crc32", "shard"), "sharded-rows")
    group = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("group")
    counts = placed.groupBy("shard", group).count()
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "group").orderBy("doc_id")
    return placed.withColumn("group", group).join(starts, ["shard", "group"]).withColumn(
        "slot", F.col("start") + F.row_number().over(order) - 1).select("doc_id", "size", "text_crc32", "shard", "slot")
