"""Choose documents so that sources reach target weights in a token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.tables import SPACES, free_name, save, tidy

# How many ranges of the random order are summed at each of two steps before
# the documents of a single range are put in order one by one.
RANGES = 256


def count_words(text: Column) -> Column:
    """Words of a text and one end mark, the unit of the token budget."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{SPACES}|{SPACES}$", "")
    return F.when(trimmed == "", 1).otherwise(F.regexp_count(trimmed, F.lit(SPACES)) + 2).cast("long")


def _share_out(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``.

    A child that holds less than its share gives the rest to its siblings, in
    proportion to their weights. Children are taken in order of capacity per
    weight; those before the first that can fill its share are used up.
    """
    siblings = Window.partitionBy(*keys[:-1]) if keys[1:] else Window.partitionBy(F.lit(0))
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), keys[-1])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rate = ((F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0)))
            / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    nodes = nodes.withColumns({"rate": rate, "available": F.sum("capacity").over(siblings)})
    # From the first child that can fill its share on, rates only fall.
    level = F.max(F.when(F.col("capacity") > F.col("rate") * F.col("weight"), F.col("rate"))).over(siblings)
    nodes = nodes.withColumn("level", level)
    filled = (F.col("available") <= F.col("budget")) | F.col("level").isNull()
    share = F.when(filled, F.col("capacity").cast("double")).otherwise(
        F.least(F.col("capacity").cast("double"), F.col("level") * F.col("weight")))
    return nodes.withColumn("share", share)


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, float], budget: int,
                 epochs: int) -> DataFrame:
    """Token budget of each leaf of the tree, given its ``tokens``.

    ``weights`` maps a node's path, such as ``long/en``, to its weight among
    its siblings; nodes that it does not list weigh 1, and those of weight 0
    or less get nothing. A shortage goes to siblings first, and beyond the
    parent only if all of them are used up.
    """
    pairs = [F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]
    table = F.create_map(*pairs) if pairs else F.lit(None).cast("map<string,double>")
    for depth in range(1, len(levels) + 1):
        weight = F.coalesce(F.try_element_at(table, F.concat_ws("/", *levels[:depth])), F.lit(1.0))
        leaves = leaves.withColumn(f"weight{depth}", weight).filter(F.col(f"weight{depth}") > 0)
    budgets = None
    for depth in range(1, len(levels) + 1):
        nodes = leaves.groupBy(*levels[:depth]).agg(
            (F.sum("tokens") * epochs).alias("capacity"), F.first(f"weight{depth}").alias("weight"))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(budgets, levels[: depth - 1])
        budgets = _share_out(nodes, levels[:depth]).select(*levels[:depth], F.col("share").alias("budget"))
    return budgets


def _first_tokens(rows: DataFrame, leaf: str) -> DataFrame:
    """Rows in order of ``key`` whose running ``tokens`` stay within ``rest``.

    Tokens are summed over ranges of the key, then over parts of the range in
    which a leaf's budget ends; only the rows of such a part are put in order,
    so that no task ever gets the rows of a whole leaf.
    """
    chosen = []
    for shift in (56, 48):
        part = F.shiftrightunsigned("key", shift).bitwiseAND(F.lit(RANGES - 1))
        rows = rows.withColumn("part", part)
        sums = rows.groupBy(leaf, "part").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("limit"))
        running = F.sum("sum").over(Window.partitionBy(leaf).orderBy("part"))
        sums = sums.withColumn("end", running)
        # A row per leaf: read from a file, its size is known, so it is broadcast
        # while small and the rows of a large leaf stay where they are.
        cuts = save(sums.filter(F.col("end") > F.col("limit")).groupBy(F.col(leaf).alias("cut_leaf")).agg(
            F.min("part").alias("cut"), F.min_by(F.col("end") - F.col("sum"), "part").alias("spent")), "mixing-cuts")
        rows = rows.join(cuts, rows[leaf] == cuts["cut_leaf"], "left").drop("cut_leaf")
        chosen.append(rows.filter("cut is null or part < cut").drop("part", "cut", "spent"))
        rows = rows.filter("part = cut").withColumn("rest", F.col("rest") - F.col("spent")).drop("part", "cut", "spent")
    order = Window.partitionBy(leaf).orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    chosen.append(rows.withColumn("end", F.sum("tokens").over(order)).filter("end <= rest").drop("end"))
    return chosen[0].unionByName(chosen[1]).unionByName(chosen[2])


@tidy
def mix_sources(docs: DataFrame, levels: list[Column], weights: dict[str, float], budget_share: float = 0.75,
                epochs: int = 4, seed: int = 17, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Choose documents by a tree of weights until a token budget is spent.

    ``levels`` give a document's place in the tree, from the root down. The
    budget is ``budget_share`` of all tokens. A leaf repeats its documents up
    to ``epochs`` times, each time in a new random order that follows from
    ``seed``, and takes the longest beginning that fits its budget.

    Missing levels count as empty names. An empty text has one token, its
    end. Rows that repeat an id are chosen or left together, but for those at
    the very end of a budget. Other columns are ignored; an empty table gives
    no rows. Returns ``doc_id``, ``path``, ``tokens`` and ``epoch`` from 0, a
    row for each time that a document is taken.
    """
    names = [f"level{k}" for k in range(len(levels))]
    # A slash inside a name is escaped, as slashes separate the names in a path.
    places = [F.replace(F.coalesce(level.cast("string"), F.lit("")), F.lit("/"), F.lit("\\/")) for level in levels]
    rows = save(docs.select(
        docs[id].alias("id"), count_words(docs[text]).alias("tokens"),
        *[place.alias(name) for place, name in zip(places, names)]), "mixing-tokens")
    leaves = save(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mixing-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, weights, int(total * budget_share), epochs)
    # Shares are floating point; a ten-thousandth of a token is a rounding error.
    plan = leaves.join(budgets, names).withColumn("budget", F.floor(F.col("budget") + 1e-4))
    plan = save(plan.select(
        *names, F.concat_ws("/", *names).alias("path"),
        F.floor(F.col("budget") / F.col("tokens")).alias("full"), (F.col("budget") % F.col("tokens")).alias("rest")),
        "mixing-budgets")
    placed = rows.join(plan, names).select(
        "id", "path", "tokens", "full", "rest", F.xxhash64(F.lit(seed), "full", "id").alias("key"))
    whole = placed.filter("full > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("full").cast("int") - 1)))
    begun = _first_tokens(placed.filter("rest > 0"), "path").withColumn("epoch", F.col("full").cast("int"))
    columns = [F.col("id").alias("doc_id"), "path", "tokens", "epoch"]
    return whole.select(*columns).unionByName(begun.select(*columns))


def take_mixed(docs: DataFrame, levels: list[Column], weights: dict[str, float], budget_share: float,
               epochs: int = 1, seed: int = 17, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The chosen documents themselves, once for each epoch; see ``mix_sources``."""
    chosen = mix_sources(docs, levels, weights, budget_share, epochs, seed, id, text)
    name = free_name(docs, "chosen_id")
    chosen = chosen.select(F.col("doc_id").alias(name), "epoch").distinct().select(name)
    return docs.join(chosen, docs[id].eqNullSafe(chosen[name])).select(*[docs[column] for column in docs.columns])
