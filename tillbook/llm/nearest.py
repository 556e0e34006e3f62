"""Approximate nearest neighbours over a sharded table of vectors.

Rows are dealt to shards by a hash of their id. One task builds each shard's
graph, which is stored as a row; blocks of queries then search every graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.neighbour_graph import Graph, build, search
from tillbook.llm.vectors import BLOCK, block_of, blocks, every_pair, matrix_of, unpack, usable
from tillbook.sources.tables import shared_dir

_QUERY_ROWS = 1024  # in a block


def _lifted(matrix: np.ndarray) -> np.ndarray:
    """Unit vectors whose nearest ones have the largest inner product with a query.

    One more component brings all to the length of the longest.
    """
    plain = matrix.astype(np.float64)
    square = np.square(plain).sum(axis=1)
    longest = square.max()
    rest = longest - square
    rest[rest < 1e-6 * longest] = 0
    return (np.column_stack([plain, np.sqrt(rest)]) / np.sqrt(longest)).astype(np.float32)


def build_index(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", shard_rows: int = 8192,
                degree: int = 32, beam: int = 64, slack: float = 1.2) -> DataFrame:
    """One row per shard with its vectors and graph; every usable vector is in one.

    Vectors that are null, zero, or hold null or non-finite components are left
    out. A shard holds about ``shard_rows`` vectors, or 1/200 of a larger
    table, up to 2^14: in larger graphs, a beam of 128 misses too many.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.where(usable(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(vec_id).isNotNull())
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    count = rows.count()
    shards = max(1, -(-count // max(shard_rows, min(count // 200, 1 << 14))))

    def shard(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        ids, matrix = group["vec_id"].to_numpy(), matrix_of(group["vector"])
        # Equal vectors share a node, which lists their ids in order.
        _, first, node, copies = np.unique(matrix, axis=0, return_index=True, return_inverse=True, return_counts=True)
        graph = build(_lifted(matrix[first]), degree, beam, slack)
        return pa.Table.from_pylist([block_of(ids[first], matrix[first]) | {
            "members": ids[np.argsort(node.ravel(), kind="stable")].astype("<i8").tobytes(),
            "copies": copies.astype("<i4").tobytes(), "neighbours": graph.neighbours.astype("<i4").tobytes(),
            "start": graph.start, "block": group["shard"][0].as_py()}], out)

    out = pa.schema([("ids", pa.binary()), ("width", pa.int64()), ("single", pa.bool_()), ("vectors", pa.binary()),
                     ("longest", pa.float64()), ("members", pa.binary()), ("copies", pa.binary()),
                     ("neighbours", pa.binary()), ("start", pa.int64()), ("block", pa.int64())])
    return (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
            .groupBy("shard").applyInArrow(
                shard, f"{BLOCK}, members binary, copies binary, neighbours binary, start long, block long").checkpoint())


def search_index(index: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128, vec_id: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    inner product in double precision; ties go to the smaller ``vec_id``. A
    query's own id is no answer to it. Unusable queries get no answer, repeated
    ones share one list. An empty index or query table gives no rows.
    """
    rows = queries.where(usable(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(vec_id).isNotNull())
    asked = blocks(rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).dropDuplicates(["vec_id"]),
                   _QUERY_ROWS).checkpoint()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = batch.slice(i, 1).to_pylist()[0]
                yield _answers(pair["query"], pair["candidate"], k, beam)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (every_pair(asked, index, asked.count(), index.count()).mapInArrow(find, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _answers(query: dict, shard: dict, k: int, beam: int) -> pa.RecordBatch:
    """The best ``k`` of one shard for each query of a block."""
    own, asked = unpack(query)
    first, matrix = unpack(shard)
    graph = Graph(_lifted(matrix), np.frombuffer(shard["neighbours"], "<i4").reshape(len(first) + 1, -1), shard["start"])
    members, copies = np.frombuffer(shard["members"], "<i8"), np.frombuffer(shard["copies"], "<i4")
    common = min(asked.shape[1], matrix.shape[1])  # a shorter vector counts as filled up with zeros
    asked, matrix = (m[:, :common].astype(np.float64) for m in (asked, matrix))
    lifted = np.zeros((len(asked), graph.vectors.shape[1]), np.float32)
    lifted[:, :common] = asked / np.maximum(np.sqrt(np.square(asked).sum(axis=1, keepdims=True)), 1e-300)
    found, _ = search(graph, lifted, max(beam, k + 1))
    row, place = np.nonzero(found >= 0)
    node = found[row, place]
    score = np.einsum("ij,ij->i", asked[row], matrix[node])
    # Of equal vectors, the smallest ids can be among the best k; one may be the query's own.
    some = np.minimum(copies[node], k + 1)
    at = np.repeat((np.cumsum(copies) - copies)[node] - np.cumsum(some) + some, some) + np.arange(some.sum())
    row, score, ids = np.repeat(row, some), np.repeat(score, some), members[at]
    other = ids != own[row]
    row, score, ids = row[other], score[other], ids[other]
    order = np.lexsort([ids, -score, row])
    row, score, ids = row[order], score[order], ids[order]
    best = np.arange(len(row)) - np.searchsorted(row, row, "left") < k
    return pa.RecordBatch.from_arrays([pa.array(own[row[best]]), pa.array(ids[best]), pa.array(score[best])],
                                      ["query_id", "vec_id", "score"])
