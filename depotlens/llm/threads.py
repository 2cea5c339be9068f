"""Rebuild conversations from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.tables import SPACES, save, tidy
from depotlens.operators.relational import union_by_name

# Lines with the same quote marks, up to a blank line or a change of depth.
PASSAGE = r"(?m)^((?:>[ ]?)*+)(?=[^\S\n]*\S).*+(?:\n\1(?![ ]?>)(?=[^\S\n]*\S).*+)*+"
MARKS = r"(?m)^(?:>[ ]?)++"
# The line with which mail programs introduce a quote; any other line before one is the author's own.
INTRODUCTION = (r"(?imu)^(?!>)[^\n]{0,300}\b(?:wrote|writes|schrieb|schreibt|a écrit|écrivait|escribió|ha scritto)\b[^\n]{0,80}:[ ]*\n"
                r"(?=[ ]*\n?>)")

# Of passages that more messages wrote, such as a disclaimer, only one message
# counts among those that wrote the same ones: the earliest.
FEW = 8


def _passages(text: Column) -> Column:
    """Passages of a text: quote depth, words as written, and a hash of them."""
    plain = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), "\r\n?", "\n"), INTRODUCTION, "")

    def describe(passage: Column, place: Column) -> Column:
        marks = F.regexp_extract(passage, MARKS, 0)
        words = F.regexp_replace(passage, MARKS, "")
        same = F.lower(F.trim(F.regexp_replace(words, SPACES, " ")))
        return F.struct((F.length(marks) - F.length(F.replace(marks, F.lit(">")))).alias("depth"), words.alias("words"),
                        F.xxhash64(same).alias("a"), F.xxhash64(F.lit(1), same).alias("b"), F.length(same).alias("length"))

    return F.transform(F.regexp_extract_all(plain, F.lit(PASSAGE), F.lit(0)), describe)


def _common_sources(written: DataFrame, common: DataFrame, key: list[str]) -> DataFrame:
    """For each common passage, the messages that may be quoted where no other passage tells.

    Of messages that wrote the same common passages, none can match more of a
    quote than another, so the earliest stands for all of them.
    """
    wrote = written.join(common, key).groupBy("group", "parent").agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("common"))
    return wrote.groupBy("group", "common").agg(F.min("parent").alias("parent")).select("group", F.inline("common"), "parent")


@tidy
def rebuild_threads(messages: DataFrame, id: str = "message_id", text: str = "text", sent: str = "sent",
                    within: str | None = None) -> DataFrame:
    """Link replies to the messages that they quote, and order conversations.

    A message's text is split into passages by quote depth. Each quoted one is
    looked up by its hash, white space and case aside, among what earlier
    messages wrote themselves (of the same ``within`` value, if it is given).
    A reply follows the message of which it quotes most at the least depth; of
    equal matches the earliest counts, however many messages wrote the same words.

    A missing text is a message without words. Missing times sort first, equal
    ones by id. Of rows that repeat an id one counts. Other columns are
    ignored. Returns ``message_id``, ``conversation_id`` (its first message),
    ``parent_id``, ``depth`` (steps from the first message), ``sent`` and
    ``text`` without quotes; order by conversation, depth and time.
    """
    group = messages[within].cast("string") if within else F.lit("")
    rows = messages.select(
        messages[id].cast("long").alias("id"), F.coalesce(group, F.lit("")).alias("group"),
        F.struct(messages[sent].alias("sent"), messages[id].cast("long").alias("id")).alias("time"),
        _passages(messages[text]).alias("passages")).filter(F.col("id").isNotNull())
    rows = save(rows.groupBy("id").agg(F.min(F.struct("time", "group", "passages")).alias("m")).select("id", "m.*"), "messages")
    passages = rows.select("id", "group", "time", F.inline("passages"))

    key = ["group", "a", "b"]
    written = passages.filter("depth = 0").select(*key, F.col("time").alias("parent")).distinct()
    writers = save(written.groupBy(*key).agg(F.count("*").alias("writers"), F.min("parent").alias("parent")), "passages")
    few = writers.filter(F.col("writers").between(2, FEW)).select(*key)
    sources = union_by_name([
        writers.filter("writers = 1").select(*key, "parent"), written.join(few, key).select(*key, "parent"),
        _common_sources(written, writers.filter(F.col("writers") > FEW).select(*key), key)])
    quoted = passages.filter("depth > 0").select("id", "time", "depth", "length", *key)
    found = quoted.join(sources, key).filter(F.col("parent") < F.col("time"))
    found = found.groupBy("id", "depth").agg(F.collect_set("parent").alias("parents"))
    nearest = save(found.groupBy("id").agg(F.min("depth").alias("depth"), F.min_by("parents", "depth").alias("parents")), "quoted-messages")
    # Where several may be meant, all that is quoted of each decides.
    several = nearest.filter(F.size("parents") > 1).select("id", "depth", F.explode("parents").alias("parent"))
    matched = several.join(quoted.select("id", "depth", "length", *key), ["id", "depth"]).join(written, [*key, "parent"])
    matched = matched.groupBy("id", "parent").agg(F.sum("length").alias("length"))
    best = matched.groupBy("id").agg(F.min_by("parent", F.struct(-F.col("length"), F.col("parent"))).alias("parent"))
    single = nearest.filter(F.size("parents") == 1).select("id", F.col("parents")[0].alias("parent"))
    links = save(single.unionByName(best).select("id", F.col("parent.id").alias("parent")), "reply-links")

    # Each round doubles the steps that a message looks back. Those that found their first message are done.
    moving, done = links.select("id", F.col("parent").alias("root"), F.lit(1).alias("depth")), []
    while True:
        above = union_by_name([moving, *done]).select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = save(moving.join(above, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved")), "reply-roots")
        done.append(joined.filter("not moved").drop("moved"))
        moving = joined.filter("moved").drop("moved")
        if moving.isEmpty():
            break
    steps = union_by_name(done)
    own = F.filter("passages", lambda p: p["depth"] == 0)
    return rows.join(links, "id", "left").join(steps, "id", "left").select(
        F.col("id").alias("message_id"), F.coalesce("root", "id").alias("conversation_id"), F.col("parent").alias("parent_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"), F.col("time.sent").alias("sent"),
        F.array_join(F.transform(own, lambda p: p["words"]), "\n\n").alias("text"))
