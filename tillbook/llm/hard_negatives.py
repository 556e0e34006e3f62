"""Hard negatives: rows of another label that score close to an anchor's positives.

Scores are exact inner products of whole numbers. Several candidates are packed
into one wide number for each component: a bias makes their components
non-negative, and each candidate gets a field of its own digits. One product
with the anchor's component then serves all of them, and their scores are read
from the fields of the sum (Kronecker substitution). The wide numbers are kept
in doubles, which hold whole numbers exactly up to 2^53 and multiply fastest.

Anchors and candidates are dealt to groups, and a task compares one group of
each, so neither a label nor many copies of a vector can overload a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.vectors import matrix_of, usable
from tillbook.sources.tables import shared_dir

_ANCHORS, _CANDIDATES = 2048, 16_384  # in a task at most, on average
_LEAST_TASKS = 32  # smaller tables are cut finer
_EXACT = 1 << 53
_DIGITS = 50  # leaves room to number anchors and scores in one 64-bit key
_AT_ONCE = 1 << 20  # scores held in memory


class PackedCandidates:
    """Whole-number vectors, several to a row of wide numbers."""

    def __init__(self, candidates: np.ndarray, anchors: np.ndarray) -> None:
        """``anchors`` are the vectors to be multiplied later; they decide how wide a field must be."""
        self.count, width = candidates.shape
        self.low = candidates.min(initial=0)
        biased = candidates - self.low
        # No score is larger than the product of the longest vectors.
        longest = [float(np.square(m).sum(axis=1).max(initial=0)) for m in (candidates, anchors)]
        self.most = int(np.sqrt(longest[0] * longest[1])) + 1
        self.digits = (2 * self.most).bit_length()
        # As many fields as leave every partial sum of the products exact.
        reach = int(np.abs(anchors).sum(axis=1).max(initial=0)) * int(max(biased.max(initial=0), -self.low)) + self.most
        self.fields = 0
        while self.digits * (self.fields + 1) <= _DIGITS and reach * self._ones(self.fields + 1) < _EXACT:
            self.fields += 1
        if not self.fields:
            raise ValueError("vectors are too long for exact scores; choose a smaller scale")
        rows = -(-self.count // self.fields)
        padded = np.zeros((rows * self.fields, width))
        padded[:self.count] = biased
        # Candidate i is in field i // rows, so that the fields of a result lie one after another.
        self.wide = sum(padded[f * rows:(f + 1) * rows] * float(1 << self.digits * f) for f in range(self.fields)).T

    def _ones(self, fields: int) -> int:
        """A number that holds 1 in each field."""
        return sum(1 << self.digits * f for f in range(fields))

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products of every anchor with every candidate."""
        # The bias has added low * sum(anchor) to each field; ``most`` makes negative scores non-negative.
        offset = self.most + self.low * anchors.sum(axis=1, keepdims=True)
        total = (anchors @ self.wide + offset * self._ones(self.fields)).astype(np.int64)
        mask = (1 << self.digits) - 1
        fields = [(total >> self.digits * f & mask) - self.most for f in range(self.fields)]
        return np.concatenate(fields, axis=1)[:, :self.count]


def _ranked(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and scores of the chosen pairs, by row, falling score and column."""
    row, column = np.nonzero(chosen)
    score = scores[row, column]
    order = np.lexsort([-score, row])  # stable, so columns stay in order
    return row[order], column[order], score[order]


def _whole(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    matrix = np.floor(matrix_of(vectors).astype(np.float64) * scale)
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))  # a shorter vector ends in zeros


def _compared(anchors: pa.Table, rows: pa.Table, scale: int):
    """Anchors some at a time: their places, their scores with all rows, equal labels, and other ids."""
    width = max(matrix_of(t["vector"]).shape[1] for t in (anchors, rows))
    a, b = (_whole(t["vector"], width, scale) for t in (anchors, rows))
    labels = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks], rows["label"].type)
    codes = labels.combine_chunks().dictionary_encode().indices.to_numpy()
    ids, others = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    packed = PackedCandidates(b, a)
    step = max(1, _AT_ONCE // len(others))
    for at in range(0, len(ids), step):
        own = slice(at, at + step)
        same = codes[:len(ids)][own, None] == codes[len(ids):]
        yield np.arange(len(ids))[own], packed.scores(a[own]), same, ids[own, None] != others


def _nearest_alike(anchors: pa.Table, rows: pa.Table, scale: int, most: int) -> pa.Table:
    """The best ``most`` rows of each anchor's own label."""
    rows = rows.sort_by("vec_id")
    ids, others, out = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy(), []
    for places, scores, same, other in _compared(anchors, rows, scale):
        row, column, score = _ranked(scores, same & other)
        first = np.arange(len(row)) - np.searchsorted(row, row) < most
        out.append(pa.table({"anchor_id": ids[places][row[first]], "positive_id": others[column[first]],
                             "positive_score": score[first]}))
    return pa.concat_tables(out)


def _nearest_unlike(anchors: pa.Table, rows: pa.Table, scale: int, most: int, low: int, high: int) -> pa.Table:
    """For each positive of an anchor, the best ``most`` rows of other labels between its bounds."""
    rows = rows.sort_by("vec_id")
    ids, others, out = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy(), []
    positives = anchors["positives"].combine_chunks()
    of = np.repeat(np.arange(len(ids)), np.diff(positives.offsets.to_numpy()))
    found = positives.flatten()
    place, positive, value = (found.field(c).to_numpy() for c in ("place", "positive_id", "positive_score"))
    least, largest = -(-low * value // 100), high * value // 100
    for places, scores, same, _ in _compared(anchors, rows, scale):
        mine = slice(*np.searchsorted(of, [places[0], places[-1] + 1]))
        own, floor, top = of[mine] - places[0], least[mine], largest[mine]
        bottom = np.full(len(places), np.iinfo(np.int64).max)
        ceiling = np.full(len(places), np.iinfo(np.int64).min)
        np.minimum.at(bottom, own, floor)
        np.maximum.at(ceiling, own, top)
        row, column, score = _ranked(scores, ~same & (scores >= bottom[:, None]) & (scores <= ceiling[:, None]))
        # Falling scores of one anchor after another make a rising key.
        span = 2 * max(int(np.abs(scores).max(initial=0)), int(np.abs(value).max(initial=0))) + 2
        key = row * span + (span // 2 - score)
        start = np.searchsorted(key, own * span + (span // 2 - np.clip(top, -span // 2 + 1, span // 2 - 1)))
        at = start[:, None] + np.arange(most)
        inside = at < len(key)
        at = np.where(inside, at, 0)
        if len(key):
            inside &= (row[at] == own[:, None]) & (score[at] >= floor[:, None]) & (score[at] <= top[:, None])
        pair, nth = np.nonzero(inside)
        at = at[pair, nth]
        out.append(pa.table({"anchor_id": ids[places][own[pair]], "place": place[mine][pair],
                             "positive_id": positive[mine][pair], "positive_score": value[mine][pair],
                             "negative_id": others[column[at]], "negative_score": score[at]}))
    return pa.concat_tables(out)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """Hard negatives for every row that ``anchors`` selects.

    A component counts as ``floor(scale * x)``, and a row's score is its inner
    product with the anchor. An anchor's positives are its ``positives`` best
    other rows of the same label. For each, the ``negatives`` best rows of other
    labels are returned whose score is ``low`` to ``high`` percent of the
    positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id`` and both scores. Ties go to the smaller id.

    Rows without an id or a label take no part, nor do vectors that are null or
    hold null or non-finite components; a shorter vector counts as filled up
    with zeros. Repeated rows are candidates each; as anchors, rows that share an
    id count once, with the smallest label and vector. With fewer candidates than
    asked for, all are returned. An empty table gives no rows. Vectors so long
    that scores could pass 2^49 raise an error.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.where(usable(F.col(vector)) & F.col(vec_id).isNotNull() & F.col(label).isNotNull())
    plain = [F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector")]
    asked = rows.where(anchors).select(*plain).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    asked = asked.select("vec_id", "row.label", "row.vector")
    rows = rows.select(*plain)
    n_rows, n_asked = rows.count(), asked.count()
    parts = max(1, -(-n_rows // _CANDIDATES), min(_LEAST_TASKS, n_rows // 1024))
    groups = max(1, -(-n_asked // _ANCHORS))
    tasks = 2 * groups * parts

    def met(chosen: DataFrame):
        """Groups of anchors with groups of rows, each pair of groups in one task."""
        part, group = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (parts, groups))
        own_group, own_part = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (groups, parts))
        left = chosen.withColumn("part", part).withColumn("group", own_group)
        right = rows.withColumn("part", own_part).withColumn("group", group)
        # A stated number of partitions keeps Spark from joining small but slow tasks.
        return (left.repartition(tasks, "part", "group").groupBy("part", "group")
                .cogroup(right.repartition(tasks, "part", "group").groupBy("part", "group")))

    def alike(a: pa.Table, b: pa.Table) -> pa.Table:
        return _nearest_alike(a, b, scale, positives) if a.num_rows and b.num_rows else _nothing(found_type)

    def unlike(a: pa.Table, b: pa.Table) -> pa.Table:
        return _nearest_unlike(a, b, scale, negatives, low, high) if a.num_rows and b.num_rows else _nothing(out_type)

    found_type = ["anchor_id", "positive_id", "positive_score"]
    out_type = ["anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"]
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = (met(asked).applyInArrow(alike, ", ".join(f"{c} long" for c in found_type))
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
             .groupBy(F.col("anchor_id").alias("vec_id"))
             .agg(F.sort_array(F.collect_list(F.struct(F.col("place").cast("long").alias("place"), "positive_id", "positive_score"))).alias("positives"))
             .checkpoint())
    hard = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (met(asked.join(found, "vec_id")).applyInArrow(unlike, ", ".join(f"{c} long" for c in out_type))
            .withColumn("rank", F.row_number().over(hard)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _nothing(columns: list[str]) -> pa.Table:
    return pa.table({c: pa.array([], pa.int64()) for c in columns})
