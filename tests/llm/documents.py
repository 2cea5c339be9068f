"""Small made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "id string, kept string, size string, path string, component string, tokens string, ids string")
WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi") for b in ("ra", "su", "ti") for c in ("n", "s", "l", "", "m")]


def prose(seed: int, words: int) -> list[str]:
    chance = random.Random(seed)
    return [chance.choice(WORDS) + str(chance.randrange(40)) for _ in range(words)]


def odd_documents() -> list[tuple]:
    """Nulls, blanks, short, long and repeated texts, copies and near copies."""
    base, long = prose(1, 120), prose(2, 30_000)
    near = [*base[:60], "other", *base[61:]]
    texts = [
        None, "", " \n\t", "one", "One ", "o ne", "two words", "1234 5678", "漢字 かな", "a b", "é è",
        " ".join(base), "\n".join(base), " ".join(near), " ".join([*near, "end"]), " ".join(long), " ".join(long[:-5]),
        "same " * 300, "x" * 50_000, " ".join(prose(3, 40)), " ".join(prose(4, 40)), "<|endoftext|> in a text",
    ]
    rows = [(k, text, [None, "en", "de"][k % 3], [None, "a/b", "a"][k % 3]) for k, text in enumerate(texts)]
    rows += [rows[11], rows[3], (None, "no id", "en", "a"), (100, "last", None, None)]
    return [(i, t, lang, source, len(t or ""), *["clash"] * 7) for i, t, lang, source in rows]


def odd_frame(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


def empty_frame(spark):
    return spark.createDataFrame([], SCHEMA)
