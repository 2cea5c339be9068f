"""Judge the quality of documents with two classifiers that teach each other."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.tables import save, tidy

# At most about so many labelled documents fit the classifiers. Those that they
# label for each other are chosen from all documents, and all are scored.
SAMPLE = 20_000
ROUNDS = 5
# A classifier passes on labels it is this sure of, so many per round and class.
CONFIDENT, PASSED_ON = 0.97, 500
# Words that tell rejected documents apart: in so many of them, and mostly there.
TELLING_WORDS, LEAST_DOCUMENTS, LEAST_SHARE = 200, 10, 0.9
HASHED = 8


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def text_features(text: Column, telling: list[str]) -> dict[str, Column]:
    """What a text's characters and words look like."""
    length = F.greatest(F.length(text), F.lit(1))
    words = _words(text)
    listed = F.array(*[F.lit(word) for word in telling]).cast("array<string>")
    share = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / length
    return {
        "letters": share(r"\p{L}+"), "capitals": share(r"\p{Lu}+"), "digits": share(r"\p{N}+"), "symbols": share(r"[^\p{L}\p{N}\s]+"),
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(F.size(words).cast("double")),
        "longest_words": length / F.size(words),
        "telling_words": F.log1p(F.size(F.array_intersect(words, listed)).cast("double")),
        "any_telling_word": F.arrays_overlap(words, listed).cast("double"),
    }


def metadata_features(text: Column, categories: list[Column]) -> dict[str, Column]:
    """Where a document comes from and how it is laid out."""
    lines = F.regexp_count(text, F.lit("\n")) + 1
    out = {"length": F.log1p(F.length(text)), "lines": F.log1p(lines), "line_length": F.log1p(F.length(text) / lines)}
    for number, category in enumerate(categories):
        place = F.pmod(F.xxhash64(F.coalesce(category.cast("string"), F.lit(""))), F.lit(HASHED))
        out |= {f"category{number}_{k}": (place == k).cast("double") for k in range(HASHED)}
    return out


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the intercept first."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[0] = 1e-6
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - ridge * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _logits(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[0] + features @ weights[1:]


def co_train(views: list[np.ndarray], labels: np.ndarray, held: np.ndarray,
             surest: Callable[[int, np.ndarray, float, int], dict[int, np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of both views' classifiers, and of their calibrated sum.

    In each round a classifier labels the unlabelled documents that it is
    surest of, for the other to learn from. ``surest`` finds them: given a view,
    its weights, a label and a number, it returns the ids of so many documents,
    the surest first, and their features in the other view. ``held`` marks
    labelled documents that are only used to calibrate how far each view can be trusted.
    """
    taught: list[dict[int, tuple[float, np.ndarray]]] = [{}, {}]
    for turn in range(ROUNDS + 1):
        weights = []
        for view, given in zip(views, taught):
            weights.append(fit_logistic(np.concatenate([view[~held], *(x[None] for _, x in given.values())]),
                                        np.concatenate([labels[~held], [label for label, _ in given.values()]])))
        if turn == ROUNDS:
            break
        for teacher in (0, 1):
            other = taught[1 - teacher]
            for label in (1.0, 0.0):
                found = surest(teacher, weights[teacher], label, PASSED_ON + len(other))
                new = [(key, (label, features)) for key, features in found.items() if key not in other]
                other.update(new[:PASSED_ON])
    both = np.column_stack([_logits(view[held], w) for view, w in zip(views, weights)])
    return weights, fit_logistic(both, labels[held])


def _logit(view: int, weights: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> Column:
    """A classifier's verdict on the features in column ``view0`` or ``view1``."""
    slopes = weights[1:] / spread
    terms = F.zip_with(f"view{view}", F.array(*[F.lit(float(slope)) for slope in slopes]), lambda x, slope: x * slope)
    return F.aggregate(terms, F.lit(float(weights[0] - slopes @ mean)), lambda total, x: total + x)


def _sample(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of their id."""
    part = min(1.0, rows / max(1, df.count()))
    return df.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))


@tidy
def score_quality(docs: DataFrame, labels: DataFrame, categories: list[Column], id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """How likely each document is a good one, judged by its text and its metadata.

    ``labels`` has ``doc_id`` and ``good`` (boolean); rows without either are
    left out. One classifier sees the text only, the other the document's
    ``categories``, length and layout.

    A missing text counts as empty and missing categories as a value of their
    own. Rows that repeat an id are scored each, other columns ignored. With fewer
    than five labels of a kind all scores are 0.5. Returns ``doc_id``, ``score``,
    ``text_score`` and ``metadata_score``, from 0 to 1.
    """
    content = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(docs[id].cast("long").alias("doc_id"), content.alias("text"),
                       *[column.alias(f"c{k}") for k, column in enumerate(categories)])
    labels = labels.select("doc_id", "good").dropna().groupBy("doc_id").agg(F.bool_and("good").alias("good"))
    # Every fifth label of each kind is kept for calibration; words are not chosen by these.
    place = F.row_number().over(Window.partitionBy("good").orderBy(F.xxhash64("doc_id"), "doc_id"))
    labels = save(_sample(labels, SAMPLE).withColumn("held", place % 5 == 0), "quality-labels")

    seen = rows.join(labels.filter("not held"), "doc_id").select("good", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    bad = F.count_if(~F.col("good"))
    telling = seen.filter("word != ''").groupBy("word").agg(bad.alias("bad"), (bad / F.count("*")).alias("share")).filter(
        (F.col("bad") >= LEAST_DOCUMENTS) & (F.col("share") >= LEAST_SHARE))
    telling = [row.word for row in telling.orderBy(F.desc("bad"), "word").limit(TELLING_WORDS).collect()]

    views = [text_features(F.col("text"), telling), metadata_features(F.col("text"), [F.col(f"c{k}") for k in range(len(categories))])]
    lists = [F.array(*[column.cast("double") for column in view.values()]).alias(f"view{k}") for k, view in enumerate(views)]
    features = save(rows.select("doc_id", *lists), "quality-features")

    known = features.join(labels, "doc_id").orderBy(F.xxhash64("doc_id")).select("view0", "view1", "good", "held").toPandas()
    good = known["good"].to_numpy(float)
    held = known["held"].to_numpy(bool)
    if len(set(good[~held])) < 2 or len(set(good[held])) < 2:
        half = F.lit(0.5)
        return features.select("doc_id", half.alias("score"), half.alias("text_score"), half.alias("metadata_score"))
    stack = lambda frame, name, width: np.array(frame[name].tolist(), float).reshape(-1, width)
    known_views, scales = [], []
    for k, view in enumerate(views):
        own = stack(known, f"view{k}", len(view))
        mean, spread = own.mean(0), own.std(0) + 1e-9
        scales.append((mean, spread))
        known_views.append((own - mean) / spread)
    unlabelled = save(features.filter("doc_id is not null").join(F.broadcast(labels), "doc_id", "left_anti"), "unlabelled-features")

    def surest(teacher: int, weights: np.ndarray, label: float, number: int) -> dict[int, np.ndarray]:
        sure = _logit(teacher, weights, *scales[teacher]) * (1 if label else -1)
        best = unlabelled.select("doc_id", F.col(f"view{1 - teacher}").alias("other"), sure.alias("sure")).filter(
            F.col("sure") >= float(np.log(CONFIDENT / (1 - CONFIDENT)))).orderBy(F.desc("sure"), "doc_id").limit(number)
        mean, spread = scales[1 - teacher]
        return {row.doc_id: (np.array(row.other) - mean) / spread for row in best.collect()}

    weights, trust = co_train(known_views, good, held, surest)
    logits = [_logit(k, own, *scale) for k, (own, scale) in enumerate(zip(weights, scales))]
    chance = lambda logit: 1 / (1 + F.exp(-F.least(F.greatest(logit, F.lit(-30.0)), F.lit(30.0))))
    return features.select("doc_id", chance(trust[0] + trust[1] * logits[0] + trust[2] * logits[1]).alias("score"),
                           chance(logits[0]).alias("text_score"), chance(logits[1]).alias("metadata_score"))
