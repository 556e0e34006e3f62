"""Packing tokenized documents into training sequences of several lengths.

Windows come in tiers, for example of 256, 512 and 1024 tokens. A document's
full long windows stand alone; what is left of it is routed to the shortest
tier that holds it. Long windows are filled first, their gaps closed with the
best fitting pieces of the shorter tiers; then the shorter tiers are packed the
same way. A piece is cut only where none fits a gap. Every window is thus full,
except one at the end of each input partition. Work stays within a partition:
nothing is shuffled, and a document's source or length can't overload a task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tillbook.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tillbook.llm.chunks import distinct_chunks, gather, give_back, slices, text_bytes

_MOST_KNOWN, _LONGEST_KNOWN = 200_000, 64  # chunks and their characters, some 25 MB
_SLICE_BYTES = 2 << 20  # of text that is tokenized at once
_UNCOMMON = re.compile("[^\x00-ɏ]")


class ChunkTokenizer:
    """Token ids of text chunks by a tokenizer file and the same vocabulary as ranks.

    The rank encoder is the faster one. It splits common letters exactly as the
    tokenizer file does; chunks with other characters go to the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str, ranks: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer_json = tokenizer_json
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks),
                                      special_tokens={})
        self.known: dict[str, bytes] = {}  # kept between batches, as long as there is room

    @cached_property
    def full(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.tokenizer_json)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        return tokenizer

    def ids(self, chunk: str) -> bytes:
        known = self.known.get(chunk)
        if known is not None:
            return known
        if chunk.isascii() or not _UNCOMMON.search(chunk):
            ids = self.fast.encode_ordinary(chunk)
        else:
            ids = self.full.encode(chunk, add_special_tokens=False).ids
        ids = array("I", ids).tobytes()
        if len(self.known) < _MOST_KNOWN and len(chunk) <= _LONGEST_KNOWN:
            self.known[chunk] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and each text's offsets."""
        codes, offsets, chunks = distinct_chunks(texts)
        lists = [self.ids(c) for c in chunks]
        starts = np.zeros(len(lists) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)) // 4, out=starts[1:])
        flat = np.frombuffer(b"".join(lists), np.uint32)
        ids, ends = gather(flat, starts, codes)
        return ids, ends[offsets]


@lru_cache(maxsize=2)
def chunk_tokenizer(tokenizer_json: str, ranks: str) -> ChunkTokenizer:
    return ChunkTokenizer(tokenizer_json, ranks)


class Piece(NamedTuple):
    """A run of one document's tokens."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Packer:
    """Pieces that wait for a window, and the windows filled so far."""

    def __init__(self, tiers: tuple[int, ...]) -> None:
        self.tiers = sorted(tiers)
        self.by_length: list[list[Piece]] = [[] for _ in range(self.tiers[-1] + 1)]
        self.lengths = 0  # bit n is set if a piece of n tokens waits
        self.tokens = 0
        self.windows: list[list[Piece]] = []

    def put(self, piece: Piece) -> None:
        n = len(piece.ids)
        self.by_length[n].append(piece)
        self.lengths |= 1 << n
        self.tokens += n

    def take(self, n: int) -> Piece:
        waiting = self.by_length[n]
        piece = waiting.pop()
        if not waiting:
            self.lengths ^= 1 << n
        self.tokens -= n
        return piece

    def add(self, doc: object, ids: np.ndarray) -> None:
        size, n = self.tiers[-1], len(ids)
        for start in range(0, n - size + 1, size):
            self.windows.append([Piece(doc, start, ids[start:start + size], n)])
        if n % size:
            self.put(Piece(doc, n - n % size, ids[n - n % size:], n))

    def fill(self, gap: int) -> None:
        """Fill one window of ``gap`` tokens; at least as many must wait."""
        window = []
        while gap:
            fits = self.lengths & ((2 << gap) - 1)
            if fits:
                piece = self.take(fits.bit_length() - 1)
            else:
                longer = self.lengths >> gap
                piece, rest = self.take(gap + (longer & -longer).bit_length() - 1).cut(gap)
                self.put(rest)
            window.append(piece)
            gap -= len(piece.ids)
        self.windows.append(window)

    def pack(self) -> None:
        """Fill each tier's windows for as long as pieces of that tier wait."""
        for size, shorter in zip(reversed(self.tiers), [*reversed(self.tiers[:-1]), 0]):
            while self.tokens >= size and (self.lengths & ((2 << size) - 1)) >> (shorter + 1):
                self.fill(size)

    def finish(self) -> None:
        """Use up all pieces; only the last window may stay short."""
        for size in reversed(self.tiers):
            while self.tokens >= size:
                self.fill(size)
        if self.tokens:
            self.fill(self.tokens)


def _steps(windows: list[list[Piece]], step_tokens: int) -> list[int]:
    """Deal windows to steps, longest first and in turn, so that steps weigh alike."""
    sizes = np.array([sum(len(p.ids) for p in w) for w in windows])
    steps = max(1, round(sizes.sum() / step_tokens))
    dealt = np.empty(len(windows), np.int64)
    dealt[np.argsort(-sizes, kind="stable")] = np.arange(len(windows)) % steps
    return dealt.tolist()


def pack(docs: DataFrame, tokenizer_json: str, ranks: str, doc_id: str = "doc_id", text: str = "text",
         tiers: tuple[int, ...] = (256, 512, 1024), step_tokens: int = 1 << 17, end_id: int = 0) -> DataFrame:
    """Pack every whole text, closed with ``end_id``, into windows of ``tiers`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id``, ``offset`` (the piece's place in its
    sequence), ``window`` (the sequence's length with padding) and
    ``step_group`` (sequences that make up one training step of about
    ``step_tokens`` tokens).

    A null or empty text is just ``end_id``. Repeated rows are packed as often
    as they occur, each under its own id, which may be null. Other columns are
    not read. An empty table gives no rows.
    """
    id_type = docs.schema[doc_id].dataType
    out = (T.StructType().add("doc_id", id_type).add("start", "long").add("length", "long").add("ids", "binary")
           .add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long").add("window", "long")
           .add("step_group", "long"))
    tiers = tuple(sorted(tiers))

    def rows(packer: Packer, first: int, first_step: int, arrow_id: pa.DataType) -> pa.RecordBatch:
        windows, packer.windows = packer.windows, []
        steps = _steps(windows, step_tokens)
        pieces = list(chain.from_iterable(windows))
        lengths = np.array([len(p.ids) for p in pieces], np.int64)
        per = np.array([len(w) for w in windows])
        before = np.cumsum(lengths) - lengths
        sequence = np.repeat(np.arange(len(windows)), per)
        opening = before[np.cumsum(per) - per]
        total = np.bincount(sequence, lengths).astype(np.int64)
        window = np.where(np.isin(total, tiers), total, tiers[-1])
        ends = np.concatenate([[0], np.cumsum(lengths * 4)]).astype(np.int32)
        data = np.concatenate([p.ids for p in pieces]).astype("<u4", copy=False)
        ids = pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return pa.RecordBatch.from_arrays([
            pa.array([p.doc for p in pieces], arrow_id), pa.array([p.start for p in pieces], pa.int64()),
            pa.array(lengths), ids, pa.array([p.doc_tokens for p in pieces], pa.int64()),
            pa.array(first + sequence), pa.array(before - opening[sequence]), pa.array(window[sequence]),
            pa.array(first_step + np.array(steps, np.int64)[sequence])], out.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = chunk_tokenizer(tokenizer_json, ranks), Packer(tiers)
        sequence = step = TaskContext.get().partitionId() << 33
        arrow_id = None
        for batch in batches:
            arrow_id = batch.column(0).type
            for start, end in slices(text_bytes(batch.column(1)), _SLICE_BYTES):
                part = batch.slice(start, end - start)
                ids, offsets = tokenizer.encode(part.column(1))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                for doc, a, b in zip(part.column(0).to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                    packer.add(doc, ids[a:b])
                packer.pack()
                if packer.windows:
                    count = len(packer.windows)
                    yield rows(packer, sequence, step, arrow_id)
                    sequence, step = sequence + count, step + count
        packer.finish()
        if packer.windows:
            yield rows(packer, sequence, step, arrow_id)

    return docs.select(doc_id, text).mapInArrow(lambda batches: give_back(run(batches)), out)
