"""Exact top-k search by distributed histogram selection.

Every query is scored against every candidate, block by block. Instead of
sorting the scores, rounds of counting close in on each query's k-th best: a
histogram over the possible scores is added up over all blocks, the bin that
holds the k-th best is chosen, and the next round counts within that bin only.
Once the k-th score is known, a last round returns the scores that reach it.

Scores are computed anew in every round, which costs less than keeping them.
Of its histograms, a block sends only the highest bins that hold k scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.vectors import blocks, every_pair, unpack, usable
from tillbook.sources.tables import shared_dir

_QUERY_ROWS = 1024  # in a block
_CANDIDATE_ROWS = 8192
_AT_ONCE = 1 << 20  # scores held in memory
_EXACT = 1 << 53  # doubles hold all whole numbers up to here


def _scored(pair: dict) -> Iterator[tuple[np.ndarray, ...]]:
    """Some queries at a time: ids, bounds, needs, candidate ids and scores, with NaN for a query's own id."""
    (ids, a), (others, b) = unpack(pair["query"]), unpack(pair["candidate"])
    state = pair["query"]["state"]
    low, need = (np.array([s[x] for s in state], np.int64) for x in ("low", "need"))
    common = min(a.shape[1], b.shape[1])  # a shorter vector counts as filled up with zeros
    a, b = a[:, :common], np.ascontiguousarray(b[:, :common].T)
    first, end = np.searchsorted(others, ids, "left"), np.searchsorted(others, ids, "right")
    step = max(1, _AT_ONCE // len(others))
    for at in range(0, len(ids), step):
        scores = a[at:at + step] @ b
        for row in np.flatnonzero(end[at:at + step] > first[at:at + step]).tolist():
            scores[row, first[at + row]:end[at + row]] = np.nan
        yield ids[at:at + step], low[at:at + step], need[at:at + step], others, scores


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield from _scored(batch.slice(i, 1).to_pylist()[0])


def _counted(bins: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Histograms of the scores from each query's lower bound on, in bins of ``width``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, low, need, _, scores in _pairs(batches):
            place = np.floor((scores - low[:, None]) / width)
            row, column = np.nonzero((place >= 0) & (place < bins))
            counts = np.bincount(row * bins + place[row, column].astype(np.int64), minlength=len(ids) * bins)
            counts = counts.reshape(len(ids), bins)
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            row, hit = np.nonzero((counts > 0) & (above < need[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(hit), pa.array(counts[row, hit])],
                                             ["query_id", "bin", "count"])

    return count


def _reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores above each query's k-th best, and of those equal to it the smallest ids."""
    for ids, low, need, others, scores in _pairs(batches):
        row, column = np.nonzero(scores >= low[:, None])
        score = scores[row, column].astype(np.int64)
        tied = np.flatnonzero(score == low[row])
        order = np.arange(len(tied)) - np.searchsorted(row[tied], row[tied], "left")
        keep = np.ones(len(row), bool)
        keep[tied[order >= need[row[tied]]]] = False
        yield pa.RecordBatch.from_arrays([pa.array(ids[row[keep]]), pa.array(others[column[keep]]),
                                          pa.array(score[keep])], ["query_id", "vec_id", "score"])


def exact_top_k(vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
                scale: int = 256, bins: int = 2048) -> DataFrame:
    """The ``k`` highest integer inner products of every row that ``queries`` selects.

    Components become ``floor(scale * x)``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. A query's
    own id is no candidate for it; with fewer than ``k`` candidates, all are
    returned. Vectors that are null or hold null or non-finite components take
    no part; a shorter vector counts as filled up with zeros. Repeated rows are
    candidates each and, as queries, share one list. An empty table gives no
    rows. Vectors so long that scores could pass 2^53 raise an error.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.where(usable(F.col(vector)) & F.col(vec_id).isNotNull())
    plain = [F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")]

    def whole(matrix: np.ndarray) -> np.ndarray:
        return np.floor(matrix.astype(np.float64) * scale)

    candidates = blocks(rows.select(*plain), _CANDIDATE_ROWS, whole).checkpoint()
    asked = blocks(rows.where(queries).select(*plain).dropDuplicates(["vec_id"]), _QUERY_ROWS, whole).checkpoint()
    longest, count = candidates.agg(F.max("longest"), F.count("*")).first()
    asked_count = asked.count()
    bound = int((longest or 0) ** 2) + 1  # no inner product is larger than the product of the lengths
    if bound >= _EXACT:
        raise ValueError("vectors are too long for exact scores; choose a smaller scale")

    def met(state: DataFrame) -> DataFrame:
        """Pairs of blocks, each query with its state, in the order of the block's ids."""
        listed = state.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("query_id", "low", "need"))).alias("state"))
        return every_pair(asked.join(listed, "block"), candidates, asked_count, count)

    @F.arrow_udf("array<long>")
    def listed_ids(ids: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(x.as_py(), "<i8") for x in ids], pa.list_(pa.int64()))

    # The k-th best score of a query is ``low`` or more; ``need`` counts the scores still to find from there.
    state = asked.select("block", F.explode(listed_ids("ids")).alias("query_id"), F.lit(-bound).cast("long").alias("low"),
                         F.lit(k).cast("long").alias("need"))
    width = 1
    while width * bins < 2 * bound + 1:
        width *= bins
    from_top = Window.partitionBy("query_id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    while width:
        counted = (met(state).mapInArrow(_counted(bins, width), "query_id long, bin long, count long")
                   .groupBy("query_id", "bin").agg(F.sum("count").alias("count"))
                   .withColumn("above", F.coalesce(F.sum("count").over(from_top), F.lit(0))))
        held = (F.col("above") < F.col("need")) & (F.col("above") + F.col("count") >= F.col("need"))
        hit = state.join(counted, "query_id").where(held).select(
            "query_id", (F.col("low") + F.col("bin") * width).alias("to"), (F.col("need") - F.col("above")).alias("left"))
        # A query with fewer than k candidates never finds its bin and keeps the lowest bound.
        state = (state.join(hit, "query_id", "left").select(
            "block", "query_id", F.coalesce("to", "low").alias("low"), F.coalesce("left", "need").alias("need"))
            .checkpoint())
        width //= bins
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met(state).mapInArrow(_reached, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
