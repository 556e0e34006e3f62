"""Shared helpers for searches over tables of vectors.

Vectors travel in blocks: one row holds the ids and the matrix of many vectors.
Blocks of queries meet blocks of candidates in an ordinary join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.chunks import one_array

BLOCK = "ids binary, width long, single boolean, vectors binary, longest double"
_TOGETHER = 8  # blocks of each side that meet in one task, at most
_LEAST_TASKS = 32  # smaller tables are dealt finer


def usable(vector: Column) -> Column:
    """True for a vector that is not null and whose components are all finite numbers."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce(F.forall(vector, finite), F.lit(False))


def matrix_of(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector, in the column's own number type; short vectors end in zeros."""
    vectors = one_array(vectors)
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def block_of(ids: np.ndarray, matrix: np.ndarray) -> dict:
    single = matrix.dtype == np.float32
    longest = np.sqrt(np.square(matrix, dtype=np.float64).sum(axis=1).max(initial=0))
    return {"ids": ids.astype("<i8").tobytes(), "width": matrix.shape[1], "single": bool(single),
            "vectors": matrix.astype("<f4" if single else "<f8").tobytes(), "longest": float(longest)}


def unpack(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of a block."""
    ids = np.frombuffer(block["ids"], "<i8")
    return ids, np.frombuffer(block["vectors"], "<f4" if block["single"] else "<f8").reshape(len(ids), block["width"])


def blocks(rows: DataFrame, size: int, change: Callable[[np.ndarray], np.ndarray] = lambda m: m) -> DataFrame:
    """Pack columns ``vec_id`` and ``vector`` into blocks of ``size`` rows sorted by id, numbered by ``block``.

    ``change`` is applied to each block's matrix. Checkpoint the result before
    use: how rows fall into blocks depends on how they are read.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        held = 0

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).sort_by("vec_id")
            return pa.RecordBatch.from_pylist([block_of(table["vec_id"].to_numpy(), change(matrix_of(table["vector"])))])

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, size - held)
                waiting.append(part)
                held += part.num_rows
                batch = batch.slice(part.num_rows)
                if held == size:
                    yield packed()
                    waiting, held = [], 0
        if held:
            yield packed()

    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(pack, BLOCK)
            .withColumn("block", F.monotonically_increasing_id()))


def every_pair(queries: DataFrame, candidates: DataFrame, query_blocks: int, candidate_blocks: int) -> DataFrame:
    """Each row of ``queries`` with each of ``candidates``, as structs of these names.

    Both are dealt to groups by their ``block``, and one task compares a group of
    each, so a task's work grows with neither table.
    """
    side = min(_TOGETHER, max(1, math.isqrt(query_blocks * candidate_blocks // _LEAST_TASKS)))
    groups, slices = (max(1, -(-n // side)) for n in (query_blocks, candidate_blocks))

    def dealt(rows: DataFrame, name: str, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        # A stated number of partitions keeps Spark from joining small but slow tasks.
        return rows.select(F.struct(*rows.columns).alias(name), F.pmod(F.hash("block"), F.lit(own_count)).alias(own),
                           copies.alias(other)).repartition(2 * groups * slices, "group", "slice")

    return (dealt(queries, "query", "group", groups, "slice", slices)
            .join(dealt(candidates, "candidate", "slice", slices, "group", groups), ["group", "slice"])
            .select("query", "candidate"))
