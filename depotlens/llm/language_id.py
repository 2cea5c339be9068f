"""Identify the language of texts with high-dimensional letter vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 1024
# Letters are told apart by their code point modulo this prime; 0 is any gap.
ALPHABET = 1021
REMEMBERED = 40_000
# With fewer trigrams than this, a text may be less similar to its own language.
ENOUGH_TRIGRAMS = 100


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, its letter's number, or 0 if it is no letter."""
    numbers = np.zeros(0x110000, np.int64)
    points = np.flatnonzero(np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000))
    numbers[points] = points % ALPHABET + 1
    return numbers


@lru_cache(maxsize=1)
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random vector of -1 and 1 for each letter, permuted for each position."""
    vectors = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (ALPHABET + 1, DIMENSIONS))
    return np.roll(vectors, 2, 1), np.roll(vectors, 1, 1), vectors


def _trigrams(text: str) -> np.ndarray:
    """Letter trigrams of a text, gaps between words included, as numbers."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[0], _letters()[points], [0]])
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
    if len(letters) < 3:
        return np.empty(0, np.int64)
    return (letters[:-2] << 20) | (letters[1:-1] << 10) | letters[2:]


class _Vectors:
    """Trigram vectors: the product of their letters' permuted vectors."""

    def __init__(self) -> None:
        self.rows, self.table = {}, np.empty((REMEMBERED, DIMENSIONS), np.int8)

    def bundle(self, trigrams: np.ndarray) -> np.ndarray:
        """The sum of the vectors of all trigrams."""
        kinds, counts = np.unique(trigrams, return_counts=True)
        total = np.zeros(DIMENSIONS, np.float32)
        for start in range(0, len(kinds), 4096):
            part = kinds[start : start + 4096]
            total += counts[start : start + 4096].astype(np.float32) @ self._of(part).astype(np.float32)
        return total

    def _of(self, kinds: np.ndarray) -> np.ndarray:
        keys = kinds.tolist()
        new = [key for key in keys if key not in self.rows]
        if new:
            if len(self.rows) + len(new) > REMEMBERED:
                self.rows.clear()
                new = keys
            codes, start = np.array(new), len(self.rows)
            first, second, third = _letter_vectors()
            self.table[start : start + len(new)] = first[codes >> 20] * second[(codes >> 10) & 1023] * third[codes & 1023]
            self.rows.update(zip(new, range(start, start + len(new))))
        return self.table[[self.rows[key] for key in keys]]


@lru_cache(maxsize=1)
def _vectors() -> _Vectors:
    """The vectors a task remembers. It clears them at its end, as its worker goes on to other steps."""
    return _Vectors()


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """A prototype for each language: the bundle of all trigrams of its texts.

    Each task adds up its own texts and hands over one vector per language.
    Rows without a language or a text are left out.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                bundle = _vectors().bundle(_trigrams(value.as_py()))
                sums[language] = sums.get(language, 0) + bundle.astype(np.float64)
        _vectors.cache_clear()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "vector"])

    rows = docs.select(docs[lang].cast("string").alias("lang"), docs[text].alias("text")).dropna()
    parts = rows.mapInArrow(add_up, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("sum"))
    prototypes: dict[str, np.ndarray] = {}
    for language, position, value in sums.toLocalIterator():
        prototypes.setdefault(language, np.zeros(DIMENSIONS))[position] = value
    return {language: vector for language, vector in sorted(prototypes.items()) if vector.any()}


class _Comparison:
    """Finds the prototype that is closest to a text."""

    def __init__(self, prototypes: dict[str, np.ndarray]):
        self.names = list(prototypes)
        self.matrix = np.array([v / np.linalg.norm(v) for v in prototypes.values()], np.float32).reshape(-1, DIMENSIONS)

    def closest(self, text: str | None) -> tuple[str, float]:
        return self._closest(_trigrams(text or ""))

    def is_known(self, text: str | None, least: float) -> bool:
        """Whether a text is similar enough to a language, for its length."""
        trigrams = _trigrams(text or "")
        name, score = self._closest(trigrams)
        # The similarity of a text to its language grows with the root of its
        # length; that of a word or two says too little to reject it.
        part = len(trigrams) / ENOUGH_TRIGRAMS
        return name != UNKNOWN and (part < 0.1 or score >= least * min(1.0, part ** 0.5))

    def _closest(self, trigrams: np.ndarray) -> tuple[str, float]:
        bundle = _vectors().bundle(trigrams)
        norm = float(np.linalg.norm(bundle))
        if not norm or not self.names:
            return UNKNOWN, 0.0
        cosines = self.matrix @ bundle / norm
        best = int(cosines.argmax())
        return self.names[best], min(1.0, max(0.0, float(cosines[best])))


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """The language whose prototype is closest to each text, by cosine.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the cosine, from 0 to 1.
    Texts that are missing or have no letter get ``und`` and 0, as do all if
    there are no prototypes. Of equally close languages the first by name is
    taken. Other columns are ignored, repeated rows kept, and long texts read whole.
    """
    comparison = _Comparison(prototypes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [comparison.closest(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])
        _vectors.cache_clear()

    rows = docs.select(docs[id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(compare, "doc_id long, lang_pred string, score double")


def keep_known(docs: DataFrame, prototypes: dict[str, np.ndarray], least: float, text: str = "text") -> DataFrame:
    """The documents, with all columns, that are similar enough to a prototype.

    Texts of a hundred letters and more need a similarity of ``least``, shorter
    ones less, and those of a word or two only need letters. Each row is judged
    by itself; texts that are missing or have no letter go.
    """
    comparison, place = _Comparison(prototypes), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([comparison.is_known(value.as_py(), least) for value in batch.column(place)], pa.bool_()))
        _vectors.cache_clear()

    return docs.mapInArrow(keep, docs.schema)
