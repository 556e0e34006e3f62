"""Ranked search for terms, over an inverted index of a whole table of texts.

The index is a stored table. Each row is a segment: some megabytes of texts as
one list of documents for each term. A query meets every segment. It first sums
up its short lists term by term into one list of scores. That list then joins
the long ones as one more bounded iterator, and documents are looked at in their
order: those that can't reach the best scores found so far are skipped.

Scores use whole numbers only, so they don't depend on how texts are dealt.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.chunks import one_array, slices, text_bytes
from tillbook.sources.tables import shared_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII letters and digits, and all other characters
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_SEGMENT_BYTES = 8 << 20
_QUERIES = 256  # in a block, on average
_FEW_TERMS = 200_000  # of all queries, that every executor may hold
_RANGE = 1024  # documents looked at between two looks at the best scores

INDEX = ("doc_ids binary, lengths binary, n_docs long, n_terms long, terms array<string>, n_holding array<int>, "
         "places binary, counts binary")


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs; the first byte says how many."""
    size = np.min_scalar_type(numbers.max(initial=0)).itemsize
    return bytes([size]) + numbers.astype(f"<u{size}").tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, f"<u{raw[0]}", offset=1)


def terms_of(text: Column) -> Column:
    """The terms of a text in order, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(TERM), F.lit(0))


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Every term of the texts, and the place of the text that holds it."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    # All bytes that are no part of a term become spaces; characters keep their length.
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(_PLAIN))
    parts = pc.split_pattern(pa.LargeStringArray.from_buffers(len(texts), offsets, plain), " ")
    row, words = pc.list_parent_indices(parts).to_numpy(), parts.flatten()
    some = pc.greater(pc.binary_length(words), 0)
    return row[some.to_numpy(zero_copy_only=False)], words.filter(some)


def _segment(ids: np.ndarray, texts: pa.Array) -> dict | None:
    order = np.argsort(ids, kind="stable")
    row, words = _words(texts.take(pa.array(order)))
    if not len(row):
        return None
    lengths = np.bincount(row, minlength=len(ids))
    held = np.flatnonzero(lengths)  # texts without a term are no part of the index
    place = np.cumsum(lengths > 0) - 1
    words = words.dictionary_encode()
    key = words.indices.to_numpy().astype(np.int64) * len(held) + place[row]
    key.sort()
    first = np.flatnonzero(np.diff(key, prepend=-1))
    key, counts = key[first], np.diff(first, append=len(key))
    return {"doc_ids": ids[order][held].astype("<i8").tobytes(), "lengths": _packed(lengths[held]),
            "n_docs": len(held), "n_terms": len(row), "terms": words.dictionary,
            "n_holding": np.bincount(key // len(held), minlength=len(words.dictionary)),
            "places": _packed(key % len(held)), "counts": _packed(counts)}


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index every whole text; the table is stored under the session's shared folder.

    Rows without an id, and texts that are null or hold no term, take no part.
    Repeated rows are documents each. An empty table gives an empty index.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def built() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(waiting)
            found = _segment(rows.column(0).to_numpy(), one_array(rows.column(1)))
            if found:
                lists = {"terms": found["terms"].cast(pa.string()), "n_holding": pa.array(found["n_holding"], pa.int32())}
                yield pa.RecordBatch.from_pydict({
                    name: pa.ListArray.from_arrays(pa.array([0, len(lists[name])], pa.int32()), lists[name])
                    if name in lists else [value] for name, value in found.items()})

        for batch in batches:
            for start, end in slices(text_bytes(batch.column(1)), _SEGMENT_BYTES // 4):
                part = batch.slice(start, end - start)
                waiting.append(part)
                held += int(text_bytes(part.column(1)).sum())
                if held >= _SEGMENT_BYTES:
                    yield from built()
                    waiting, held = [], 0
        if waiting:
            yield from built()

    path = f"{shared_dir(docs.sparkSession)}/lexical-index-{uuid.uuid4().hex}"
    (docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .mapInArrow(segments, INDEX).write.parquet(path))
    return docs.sparkSession.read.schema(INDEX).parquet(path)


def _weighted(index: DataFrame, queries: DataFrame, n_docs: int, item_id: str, text: str) -> DataFrame:
    """Each item with its different terms that any document holds, and their weights."""
    terms = queries.select(F.col(item_id).alias("item_id"), F.explode(terms_of(F.col(text))).alias("term")).distinct()
    # Only terms and their counts are read here, and only those that a query holds are shuffled.
    holding = (index.select(F.explode(F.arrays_zip("terms", "n_holding")).alias("x")).select("x.terms", "x.n_holding")
               .join(terms.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi")
               .groupBy(F.col("terms").alias("term")).agg(F.sum("n_holding").alias("df")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1).cast("double"))).cast("long")
    return (terms.join(holding, "term").groupBy("item_id")
            .agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms")))


@dataclass
class TermList:
    """Documents in order with their scores, none above ``most``."""

    places: np.ndarray
    scores: np.ndarray
    most: int

    def at(self, places: np.ndarray) -> np.ndarray:
        """The scores of some documents, 0 for those not listed; others are skipped over."""
        found = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        return np.where(self.places[found] == places, self.scores[found], 0)


def best_documents(lists: list[TermList], n_docs: int, k: int, short: float = 1 / 16) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the largest sums of scores above 0, best first, ties in order of documents.

    Lists of less than the share ``short`` of all documents are summed up at once.
    """
    rare = [x for x in lists if len(x.places) < short * n_docs]
    common = [x for x in lists if len(x.places) >= short * n_docs]
    if rare:
        sums = np.zeros(n_docs, np.int64)
        for x in rare:
            sums[x.places] += x.scores
        held = np.flatnonzero(sums)
        if len(held):
            common.append(TermList(held, sums[held], int(sums.max())))
    common.sort(key=lambda x: x.most)
    reach = np.cumsum([x.most for x in common])  # what the first lists can add together
    places, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for start in range(0, n_docs, _RANGE):
        # A document that only the first lists hold can't be among the best.
        needed = int(np.searchsorted(reach, least, "right"))
        if needed == len(common):
            break
        own = []
        for x in common[needed:]:
            a, b = np.searchsorted(x.places, [start, start + _RANGE])
            own.append((x.places[a:b] - start, x.scores[a:b]))
        sums = np.zeros(_RANGE, np.int64)
        for place, score in own:
            sums[place] += score
        found = np.flatnonzero(sums)
        sums = sums[found]
        for i in range(needed - 1, -1, -1):
            able = sums + reach[i] > least
            found, sums = found[able], sums[able]
            if not len(found):
                break
            sums = sums + common[i].at(found + start)
        better = sums > least
        if better.any():
            places, scores = np.concatenate([places, found[better] + start]), np.concatenate([scores, sums[better]])
            order = np.lexsort([places, -scores])[:k]
            places, scores = places[order], scores[order]
            least = int(scores[-1]) if len(scores) == k else 0
    return places, scores


def _searched(segment: dict, terms: pa.Array, items: list[dict], k: int, n_docs: int, n_terms: int) -> Iterator[tuple]:
    """Each item's best documents of one segment."""
    ids, lengths = np.frombuffer(segment["doc_ids"], "<i8"), _unpacked(segment["lengths"]).astype(np.int64)
    norm = 8 * (10 + 90 * n_docs * lengths // n_terms)
    places, counts = _unpacked(segment["places"]), _unpacked(segment["counts"])
    ends = np.concatenate([[0], np.cumsum(segment["n_holding"])])
    wanted = pa.array(sorted({t["term"] for item in items for t in item["terms"]}), terms.type)
    at = dict(zip(wanted.to_pylist(), pc.index_in(wanted, terms).to_pylist()))
    known: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def listed(term: str, weight: int) -> TermList:
        if term not in known:
            own = slice(ends[at[term]], ends[at[term] + 1])
            place, count = places[own].astype(np.int64), counts[own].astype(np.int64)
            known[term] = place, 1_000_000_000 * count // (1000 * count + norm[place])
        place, share = known[term]
        return TermList(place, weight * share, weight * int(share.max()))

    for item in items:
        lists = [listed(t["term"], t["weight"]) for t in item["terms"] if at[t["term"]] is not None and t["weight"] > 0]
        if lists:
            found, scores = best_documents(lists, len(ids), k)
            yield from ((item["item_id"], int(d), int(s)) for d, s in zip(ids[found], scores))


def search(index: DataFrame, queries: DataFrame, k: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for each row of ``queries``: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Rare terms count more, and long documents less. Only scores above 0 are
    returned, so an item may have fewer than ``k`` rows or none; ties go to the
    smaller ``doc_id``. Queries that share an id count as one with all their
    terms, a term counts once, and a null text has none. An empty index or query
    table gives no rows.
    """
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    items = _weighted(index, queries, n_docs or 0, item_id, text).checkpoint()
    count, most = items.agg(F.count("*"), F.sum(F.size("terms"))).first()
    groups = max(1, -(-count // _QUERIES))
    asked = (items.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("group"))
             .agg(F.collect_list(F.struct("item_id", "terms")).alias("items")))
    if (most or 0) <= _FEW_TERMS:
        asked = F.broadcast(asked)
    kind = queries.schema[item_id].dataType
    found_type = f"item_id {kind.simpleString()}, doc_id long, score long"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                segment = {c: row.column(c)[0].as_py() for c in ("doc_ids", "lengths", "places", "counts")}
                segment["n_holding"] = row.column("n_holding").flatten().to_numpy()
                rows = list(_searched(segment, row.column("terms").flatten(), row.column("items")[0].as_py(), k, n_docs, n_terms))
                ids = pa.array([r[0] for r in rows], batch.schema.field("items").type.value_type.field("item_id").type)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array([r[j] for r in rows], pa.int64()) for j in (1, 2))], ["item_id", "doc_id", "score"])

    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    spread = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    return (spread.join(asked, "group").mapInArrow(find, found_type)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
