"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two 64-bit fingerprints that differ in at most ``r`` bits differ in at most
``r // 2`` bits in one of their halves. For each half, a tree of vantage points
splits the fingerprints by Hamming distance: near the point or far from it. By
the triangle inequality, a far fingerprint can have a partner on the near side
only if it lies within the radius of the boundary; only then is it sent there
as well. Every linked pair so meets in at least one shard, where further
vantage distances rule out most comparisons and the rest are made exactly.
A shard that many alike fingerprints make too large is cut into parts, and
every two parts are compared in a task of their own.

Shards return no pairs, only each fingerprint's link to its group within the
shard, so a large group of copies yields as many rows as it has fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.chunks import one_array
from tillbook.llm.columns import free_name
from tillbook.llm.components import components
from tillbook.sources.tables import shared_dir

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first.

    Bits are added up in byte lanes of 64-bit words, at most 255 at a time.
    """
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 255 * 64):
        part = hashes[i:i + 255 * 64]
        part = np.append(part, np.zeros(-len(part) % 255, np.uint64)).reshape(255, -1)
        for bit in range(8):
            lanes = ((part >> np.uint64(bit)) & np.uint64(0x0101010101010101)).sum(axis=0, dtype=np.uint64)
            counts[bit::8] += lanes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for no words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    size = min(shingle, len(words))
    ends = (starts[size:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts.tolist(), ends)), np.uint64, len(ends))
    bits = np.flatnonzero(2 * _bit_counts(hashes) > len(hashes)).tolist()
    return sum(1 << b for b in bits)


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, out: str = "fingerprint") -> DataFrame:
    """Add each whole text's fingerprint as a long that holds its 64 bits.

    Words are cut at ASCII white space after A-Z is lower-cased. A text with
    fewer words than a shingle counts as one shingle; null, empty and blank
    texts get 0.
    """
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in one_array(texts)), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    # Else Spark would work them out again for every filter on them.
    return docs.withColumn(out, prints.asNondeterministic()(F.coalesce(F.col(text), F.lit(""))))


class _Tree:
    """One vantage point and boundary per level, for one half of the fingerprints."""

    def __init__(self, sample: np.ndarray, half: int, levels: int, radius: int) -> None:
        self.shift, self.radius = np.uint64(32 * half), radius
        rng = np.random.default_rng(half)
        values = self.part(sample)
        self.levels = []
        for point in rng.integers(0, 1 << 32, levels, dtype=np.uint64):
            far = np.bitwise_count(values ^ point)
            self.levels.append((point, int(np.median(far)) if len(far) else 16))

    def part(self, prints: np.ndarray) -> np.ndarray:
        return (prints >> self.shift) & np.uint64(0xFFFFFFFF)

    def shards(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``prints`` and a shard for each; boundary ones come repeatedly."""
        at, shard = np.arange(len(prints)), np.zeros(len(prints), np.int64)
        values = self.part(prints)
        for point, boundary in self.levels:
            beyond = np.bitwise_count(values ^ point).astype(np.int64)[at] - boundary
            also = (beyond > 0) & (beyond <= self.radius)
            shard = np.concatenate([shard * 2 + (beyond > 0), shard[also] * 2])
            at = np.concatenate([at, at[also]])
        return at, shard


def _local_groups(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from fingerprints to the first of their group among distinct ``prints``.

    Groups grow from one member at a time. A member is compared only with
    fingerprints that no group has yet and whose distance from a vantage point
    is within ``radius`` of its own.
    """
    distance = np.bitwise_count(prints ^ np.uint64(0x5555_3333_0F0F_6969)).astype(np.int64)
    order = np.argsort(distance, kind="stable")
    prints, distance = prints[order], distance[order]
    low = np.searchsorted(distance, np.arange(65 + 2 * radius) - radius)
    free = np.ones(len(prints), bool)
    members, firsts = [], []
    for first in range(len(prints)):
        if not free[first]:
            continue
        free[first] = False
        waiting = [first]
        while waiting:
            x = waiting.pop()
            d = distance[x]
            a, b = low[d], low[min(d + 2 * radius + 1, len(low) - 1)] if d + radius < 64 else len(prints)
            near = np.flatnonzero((np.bitwise_count(prints[a:b] ^ prints[x]) <= radius) & free[a:b]) + a
            if len(near):
                free[near] = False
                found = near.tolist()
                waiting += found
                members += found
                firsts += [first] * len(found)
    return prints[members], prints[firsts]


def link_fingerprints(prints: DataFrame, column: str = "fingerprint", radius: int = 3,
                      shard_rows: int = 2000, sample_rows: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``radius`` bits, directly or in steps.

    The parameters after it are those of :func:`deal_out`.
    """
    def join(group: pa.Table) -> pa.Table:
        a, b = _local_groups(group["fingerprint"].to_numpy().view(np.uint64), radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (deal_out(prints, column, radius, shard_rows, sample_rows).groupBy("shard", "one", "two")
            .applyInArrow(join, "a long, b long"))


def deal_out(prints: DataFrame, column: str, radius: int, shard_rows: int, sample_rows: int) -> DataFrame:
    """Each ``fingerprint`` with the shards, and the pairs of parts ``one`` and ``two`` of them, to compare it in.

    ``prints`` holds distinct fingerprints. Vantage boundaries are set on at
    most ``sample_rows`` of them; that only evens out the shards. A task compares
    about ``8 * shard_rows`` fingerprints at most, however dense a region is.
    """
    count = prints.count()
    sample = np.array([r[0] for r in prints.select(column).limit(sample_rows).collect()], np.int64).view(np.uint64)
    levels = max(0, int(np.ceil(np.log2(max(count, 1) / shard_rows) / 0.83)))
    trees = [_Tree(sample, half, levels, radius // 2) for half in (0, 1)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for half, tree in enumerate(trees):
                at, shard = tree.shards(values)
                for i in range(0, len(at), 100_000):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(shard[i:i + 100_000] * 2 + half),
                        pa.array(values[at[i:i + 100_000]].view(np.int64))], ["shard", "fingerprint"])

    dealt = prints.select(column).mapInArrow(deal, "shard long, fingerprint long")
    large = (dealt.groupBy("shard").count().where(F.col("count") > 8 * shard_rows)
             .select("shard", F.ceil(F.col("count") / (4 * shard_rows)).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own, other = F.pmod(F.xxhash64("fingerprint"), parts), F.col("other")
    return (dealt.join(large, "shard", "left")
            .select("shard", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
            .select("shard", "fingerprint", F.least("own", other).alias("one"), F.greatest("own", other).alias("two")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null, empty and blank texts share fingerprint 0. Repeated rows are each
    returned. A null ``doc_id`` is passed over unless all of a component are
    null. An empty table gives no rows.
    """
    return _grouped(docs, doc_id, text, shingle, radius).drop("root")


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, radius: int) -> DataFrame:
    """The near duplicates with ``root``, the smallest fingerprint of each component.

    Unlike ``component_id``, it differs between components whatever their ids are.
    """
    shared_dir(docs.sparkSession)
    rows = with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle)
    rows = rows.select("doc_id", "fingerprint").checkpoint()
    return _labelled(rows, radius)


def _labelled(rows: DataFrame, radius: int) -> DataFrame:
    own = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = components(link_fingerprints(own, radius=radius))
    linked = own.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    ids = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = linked.join(ids, "root").select("fingerprint", "component_id", "root")
    return rows.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                  radius: int = 3) -> DataFrame:
    """One whole row per group of near duplicates: that of the smallest ``doc_id``.

    Of repeated rows of that id, one stays. Groups whose smallest ids are equal,
    or that have none, keep a row each. All columns are kept as they are.
    """
    found = _grouped(docs, doc_id, text, shingle, radius).checkpoint()
    group, mark = free_name(docs, "component_id"), free_name(docs, "fingerprint")
    least = F.col("doc_id").eqNullSafe(F.col("component_id"))
    own = F.col(doc_id).eqNullSafe(F.col(group))
    rows = found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(least).alias("least"))
    if rows.where("rows > 1 AND least").isEmpty():
        return docs.join(found.where(least).select(F.col("component_id").alias(group)), own, "left_semi")
    # Rows of a repeated id are told apart by their fingerprints, which takes reading them again.
    chosen = found.where(least).groupBy("root", F.col("component_id").alias(group)).agg(F.min("fingerprint").alias("chosen"))
    marked = with_fingerprints(docs, text, shingle, mark)
    kept = marked.join(chosen.select(group, "chosen"), own & (marked[mark] == chosen["chosen"]), "left_semi")
    return kept.dropDuplicates([doc_id, mark]).drop(mark)
