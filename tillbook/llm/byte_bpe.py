"""Byte-level BPE encoding and decoding by replaying merges over a corpus block.

Encoding one word at a time repeats the same merges for every word. Here a
block of texts is cut into its distinct pieces, all of them are laid out in one
array of tokens, and an inverted index leads from each mergeable pair to the
positions where it stands. Merges are then applied in rank order, each to all
of its positions at once, and only the pairs next to a merged position are
looked up again. The ids equal those of a piece-by-piece encoder.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.chunks import distinct_chunks, gather, list_array, one_array, slices, text_bytes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.iinfo(np.int32).max
_SLICE_BYTES, _SLICE_TOKENS = 6 << 20, 2 << 20  # worked on at once


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class _Shapes(dict):
    """Maps a character to one of the same class where Unicode versions differ.

    The split pattern's letters and digits are those of the tokenizer library,
    whose Unicode tables may be older than the ones used for splitting here.
    """

    def __init__(self) -> None:
        single = {bytes([i]): i for i in range(256)}
        self.probes = [(tiktoken.Encoding(name, pat_str=cls, mergeable_ranks=single, special_tokens={}),
                        regex.compile(cls), stand_in)
                       for name, cls, stand_in in (("letters", r"\p{L}", "a"), ("digits", r"\p{N}", "1"))]

    def __missing__(self, code: int) -> int | str:
        char, shape = chr(code), code
        theirs = [bool(p.encode_ordinary(char)) for p, _, _ in self.probes]
        if theirs != [bool(own.match(char)) for _, own, _ in self.probes]:
            shape = next((stand_in for yes, (_, _, stand_in) in zip(theirs, self.probes) if yes), "!")
        self[code] = shape
        return shape


class Tokens:
    """The bytes of every token, for decoding."""

    def __init__(self, path: str) -> None:
        ranks = read_ranks(path)
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.token_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.token_offsets = np.concatenate([[0], np.cumsum([len(t) for t in by_id])])

    def decode(self, ids: pa.Array) -> pa.Array:
        ids = one_array(ids)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        flat = ids.flatten().to_numpy().astype(np.int64)
        data, ends = gather(self.token_bytes, self.token_offsets, flat)
        return pa.Array.from_buffers(pa.binary(), len(ids), [
            None, pa.py_buffer(ends[offsets - offsets[0]].astype(np.int32)), pa.py_buffer(data)])


class Merges:
    """A vocabulary with, for each pair of tokens that can merge, the merged token."""

    def __init__(self, path: str, pattern: str) -> None:
        self.ranks = read_ranks(path)
        self.size = max(self.ranks.values()) + 1
        self.pattern, self.shapes = regex.compile(pattern), _Shapes()
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.merged = np.append(np.fromiter(pairs.values(), np.int32, len(pairs))[order], _NONE)
        # Tokens whose making can open a merge that ranks before their own.
        self.early = np.zeros(self.size, bool)
        left, right = np.divmod(self.keys[:-1], self.size)
        for side in (left, right):
            self.early[side[self.merged[:-1] < side]] = True
        self.bytes_of = np.zeros(256, np.int32)
        for i in range(256):
            self.bytes_of[i] = self.ranks[bytes([i])]

    def pieces(self, chunk: str) -> list[str]:
        """The pieces that the split pattern finds in a chunk."""
        if chunk.isascii():
            return self.pattern.findall(chunk)
        shape = chunk.translate(self.shapes)
        return [chunk[m.start():m.end()] for m in self.pattern.finditer(shape)]

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.merged[at], _NONE)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words, end to end, with each word's offsets."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        n = int(lengths.sum())
        ends = np.cumsum(lengths)
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ids = np.append(self.bytes_of[np.frombuffer(b"".join(words), np.uint8)], np.int32(0))
        after = np.arange(1, n + 2, dtype=np.int32)
        before = np.arange(-1, n, dtype=np.int32)
        after[ends - 1] = n  # n stands for "no neighbour"
        before[ends - lengths] = n
        before = np.append(before, np.int32(n))
        there = np.ones(n + 1, bool)
        pair = np.full(n + 1, _NONE, np.int32)  # what a position and the next one merge into
        inner = np.flatnonzero(after[:n] < n).astype(np.int32)
        for part in np.array_split(inner, len(inner) // 500_000 + 1):
            pair[part] = self.lookup(ids[part], ids[after[part]])
        marked = np.zeros(n + 1, bool)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def add(positions: np.ndarray) -> None:
            rank = pair[positions]
            found = rank != _NONE
            positions, rank = positions[found], rank[found]
            if not len(rank):
                return
            order = np.argsort(rank, kind="stable")
            positions, rank = positions[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(rank)]
            for a, b, r in zip(bounds, bounds[1:], rank[bounds[:-1]].tolist()):
                if r in index:
                    index[r].append(positions[a:b])
                else:
                    index[r] = [positions[a:b]]
                    heapq.heappush(queue, r)

        add(inner)
        while queue:
            rank = heapq.heappop(queue)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            at = at[pair[at] == rank]
            if len(at) > 1:
                at = np.unique(at)
            if not len(at):
                continue
            if self.early[rank] and len(at) > 1:
                # A new pair may come first now: one merge a word, the rest wait.
                _, first = np.unique(word[at], return_index=True)
                rest = np.delete(at, first)
                at = at[first]
                if len(rest):
                    index[rank] = [rest]
                    heapq.heappush(queue, rank)
            elif len(at) > 1:
                marked[at] = True
                overlap = at[marked[after[at]]]
                for p in overlap.tolist():
                    if marked[p]:
                        marked[after[p]] = False
                kept = at[marked[at]]
                marked[at] = False
                at = kept
            gone = after[at]
            following = after[gone]
            ids[at] = rank
            there[gone] = False
            pair[gone] = _NONE
            after[at] = following
            before[following] = at
            before[n] = n
            pair[at] = np.where(following < n, self.lookup(ids[at], ids[following]), _NONE)
            left = before[at]
            left = left[left < n]
            pair[left] = self.lookup(ids[left], ids[after[left]])
            add(np.concatenate([at, left]))
        there[n] = False
        kept = np.flatnonzero(there)
        offsets = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bincount(word[kept], minlength=len(words)), out=offsets[1:])
        return ids[kept], offsets

    def encode(self, texts: pa.Array) -> pa.Array:
        codes, text_offsets, chunks = distinct_chunks(texts)
        numbers: dict[str, int] = {}
        piece_of, counts = [], []
        for chunk in chunks:
            found = self.pieces(chunk)
            counts.append(len(found))
            for piece in found:
                piece_of.append(numbers.setdefault(piece, len(numbers)))
        words = [w.encode() for w in numbers]
        whole = np.fromiter((self.ranks.get(w, -1) for w in words), np.int32, len(words))
        open_ = np.flatnonzero(whole < 0)  # the others are tokens themselves
        merged, offsets = self.replay([words[i] for i in open_])
        lengths = np.ones(len(words), np.int64)
        lengths[open_] = np.diff(offsets)
        word_offsets = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.repeat(whole, lengths)
        ids[ids < 0] = merged
        chunk_ids, piece_ends = gather(ids, word_offsets, np.array(piece_of, np.int64))
        chunk_offsets = piece_ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        out, ends = gather(chunk_ids, chunk_offsets, codes)
        return list_array(out, ends[text_offsets])


@lru_cache(maxsize=2)
def merges(path: str, pattern: str) -> Merges:
    return Merges(path, pattern)


@lru_cache(maxsize=2)
def tokens(path: str) -> Tokens:
    return Tokens(path)


def encode(docs: DataFrame, ranks_path: str, text: str = "text", out: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of every whole text as the array column ``out``.

    Null and empty texts get an empty array. All rows and other columns stay,
    repeated rows included; an older column named ``out`` is replaced.
    ``ranks_path`` must be readable in every Python process.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own, texts = merges(ranks_path, pattern), one_array(texts)
        parts = [own.encode(texts.slice(a, b - a)) for a, b in slices(text_bytes(texts), _SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(out, ids(F.coalesce(F.col(text), F.lit(""))))


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids in column ``ids`` stand for.

    A null array gives empty bytes, like an empty one.
    """
    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        own, lists = tokens(ranks_path), one_array(lists)
        parts = [own.decode(lists.slice(a, b - a)) for a, b in slices(np.diff(lists.offsets), _SLICE_TOKENS)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return docs.withColumn(out, data(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def ids_text(ids: Column) -> Column:
    """Decimal ids joined by commas."""
    return F.concat_ws(",", ids.cast("array<string>"))
