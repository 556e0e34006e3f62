"""Text quality by ordinal regression on graded ratings.

A cumulative-link model gives every text one number, the sum of its weights,
and ordered thresholds cut the line of numbers into grades. All grades share the
weights, so few ratings of a rare grade suffice. Features are hashed: which
words occur, how characters of different kinds follow each other, and how much
the text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.chunks import one_array
from tillbook.llm.passages import Words

WORDS, SHAPES, REPEATS = 1 << 16, 1 << 10, 20  # hashed words, character shapes, steps of repetition
WIDTH = WORDS + SHAPES + REPEATS + 1
# Kinds of bytes: letters, digits and parts of longer characters; others stand for themselves.
_KINDS = np.arange(256, dtype=np.int64)
for _kind, _bytes in ((1, range(65, 91)), (2, range(97, 123)), (3, range(48, 58)), (4, range(128, 256))):
    _KINDS[list(_bytes)] = _kind


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features; places may repeat."""
    raw = b" ".join((text or "").encode().split())
    if not raw:
        return np.array([WIDTH - 1]), np.ones(1, np.float32)
    found = Words([b" ".join(raw.decode().lower().encode().translate(_PLAIN).split()) or b"."]).hashes
    words = np.unique(found)
    kinds = _KINDS[np.frombuffer(raw, np.uint8)]
    pairs = (kinds[:-1] * 0x9E3779B1 + kinds[1:] * 0x85EBCA6B >> 7) % SHAPES
    counts = np.bincount(pairs, minlength=SHAPES)
    shapes = np.flatnonzero(counts)
    repeats = min(REPEATS - 1, int(REPEATS * (1 - len(words) / len(found))))
    places = np.concatenate([(words >> np.uint64(40)).astype(np.int64) % WORDS, WORDS + shapes,
                             [WORDS + SHAPES + repeats]])
    values = np.ones(len(places), np.float32)
    values[len(words):-1] = 4 * np.sqrt(counts[shapes] / max(1, len(pairs)))
    return places, values


_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))  # words without their punctuation


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class GradeModel:
    """Weights shared by all grades, and the thresholds between them in order."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """For each grade but the lowest, the probability of at least that grade."""
        places, values = features(text)
        return _logistic(values @ self.weights[places] - self.thresholds)


def fit_grades(places: np.ndarray, values: np.ndarray, lengths: np.ndarray, grades: np.ndarray,
               penalty: float = 3e-5, turns: int = 150,
               least_texts: int = 5) -> GradeModel:
    """Maximum likelihood of the cumulative logistic model, grades weighted alike."""
    names, grade = np.unique(grades, return_inverse=True)
    steps = max(0, len(names) - 1)
    share = np.bincount(grade) / len(grade)
    weight = (1 / np.sqrt(share[grade])) / np.sum(1 / np.sqrt(share[grade]))
    row = np.repeat(np.arange(len(lengths)), lengths)
    # Words that hardly any text holds say nothing about the next text.
    said = (np.bincount(places, minlength=WIDTH) >= least_texts)[places] | (places >= WORDS)
    places, values, row = places[said], values[said], row[said]
    w = np.zeros(WIDTH)
    first = -0.5 * (steps - 1)
    cuts = np.array([first, *[0.0] * (steps - 1)])[:steps]  # the lowest threshold, then logs of the gaps
    w_mean, w_square = np.zeros(WIDTH), np.zeros(WIDTH)
    c_mean, c_square = np.zeros(steps), np.zeros(steps)
    for turn in range(1, turns + 1 if steps else 1):
        gaps = np.exp(cuts[1:])
        thresholds = cuts[0] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, values * w[places], len(grade))
        # P(grade = j) = tail(j) - tail(j + 1), with tails 1 and 0 at the ends.
        tail = np.column_stack([np.ones(len(score)), _logistic(score[:, None] - thresholds), np.zeros(len(score))])
        each = np.arange(len(score))
        upper, lower = tail[each, grade], tail[each, grade + 1]
        chance = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / chance * weight, lower * (1 - lower) / chance * weight
        slope = -np.bincount(places, values * (d_upper - d_lower)[row], minlength=WIDTH) + penalty * w
        by_cut = np.bincount(grade, d_upper, steps + 1)[1:] - np.bincount(grade + 1, d_lower, steps + 2)[1:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        c_slope = np.concatenate([later[:1], later[1:] * gaps])
        for x, g, mean, square, rate in ((w, slope, w_mean, w_square, 0.05), (cuts, c_slope, c_mean, c_square, 0.05)):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x -= rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-7)
    thresholds = cuts[0] + np.concatenate([[0], np.cumsum(np.exp(cuts[1:]))]) if steps else cuts
    return GradeModel(names, w.astype(np.float32), thresholds)


def text_key(text: Column) -> Column:
    """A number that copies of a text share; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def fit(rated: DataFrame, text: str = "text", grade: str = "grade", sample_rows: int = 12_000,
        key: str | None = None) -> GradeModel | None:
    """Learn from at most ``sample_rows`` different rated texts, chosen by hash; None if there are none.

    Rows without a grade are passed over; a null text counts as empty. Copies of
    a text count once, with their most frequent grade or the lowest of those.

    ``key`` names a column that holds ``text_key`` of the text. Where ratings are
    joined to texts, add it to the texts before: whole texts then need no shuffle
    to be counted.
    """
    rows = rated.where(F.col(grade).isNotNull()).select(
        F.col(grade).cast("double").alias("grade"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        (F.col(key) if key else text_key(F.col(text))).alias("key"))
    count = rows.agg(F.approx_count_distinct("key", 0.01)).first()[0]
    if not count:
        return None
    chosen = rows.where(F.pmod("key", F.lit(1_000_000)) < 1_000_000 * min(1.0, 0.95 * sample_rows / count))
    chosen = chosen.groupBy("text").agg(F.mode("grade", True).alias("grade"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([p.astype("<i4").tobytes() for p, _ in found], pa.binary()),
                pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary())], ["grade", "places", "values"])

    sample = (chosen.select("grade", "text")
              .mapInArrow(measured, "grade double, places binary, values binary").limit(sample_rows).toArrow())
    if not sample.num_rows:
        return None
    places = sample["places"].to_pylist()
    return fit_grades(np.frombuffer(b"".join(places), "<i4"), np.frombuffer(b"".join(sample["values"].to_pylist()), "<f4"),
                      np.array([len(p) // 4 for p in places]), sample["grade"].to_numpy())


def grade(docs: DataFrame, model: GradeModel | None, text: str = "text", out: str = "quality") -> DataFrame:
    """Add ``out``: a struct of ``expected_grade`` and ``tails`` for every whole text.

    ``tails`` holds the probability of each grade above the lowest or better, in
    order. Null and empty texts are graded like any other. Without a model both
    are null. All rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    @F.arrow_udf("struct<expected_grade:double,tails:array<double>>")
    def graded(texts: pa.Array) -> pa.Array:
        own = shared.value
        found = [None if own is None else own.tails(t.as_py()) for t in one_array(texts)]
        means = [None if t is None else float(own.grades[0] + t @ np.diff(own.grades)) for t in found]
        return pa.StructArray.from_arrays(
            [pa.array(means, pa.float64()), pa.array([None if t is None else t.tolist() for t in found],
                                                     pa.list_(pa.float64()))], ["expected_grade", "tails"])

    return docs.withColumn(out, graded(F.col(text)))
