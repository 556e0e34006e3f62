"""Shared Arrow helpers: texts cut at spaces into chunks that repeat.

Tokenizers with the usual byte-level split pattern never join text across a
single space that stands before a word. A text can therefore be cut there, and
each distinct chunk has to be tokenized only once for a whole batch of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space in the widest sense; cuts are only made where no reading of
# "white space" could see a longer run.
_WIDE = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_RUN_AROUND_SPACE = rf"[{_WIDE}] (?:[{_WIDE}]|\z)"
_BEFORE_WORD = re.compile(r" (?=\S)")


def one_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def gather(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``index`` of a list column, end to end, with their new offsets."""
    lengths = np.diff(offsets)[index]
    ends = np.zeros(len(index) + 1, np.int64)
    np.cumsum(lengths, out=ends[1:])
    take = np.repeat(offsets[:-1][index] - ends[:-1], lengths)
    take += np.arange(ends[-1])
    return values[take], ends


def text_bytes(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows so that no slice of several rows adds up to over ``most``.

    What is worked out for a slice is many times its input, so this bounds memory.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, end
        start = end


def distinct_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Cut texts into chunks: a chunk number per piece, each text's offsets, the chunks.

    Joining a text's chunks gives the text back. A null text counts as empty.
    """
    texts = pc.fill_null(one_array(texts), "")
    runs = pc.match_substring_regex(texts, _RUN_AROUND_SPACE)
    odd = np.flatnonzero(runs.to_numpy(zero_copy_only=False))
    parts = pc.split_pattern(texts, " ")
    if len(odd):
        plain = np.flatnonzero(~runs.to_numpy(zero_copy_only=False))
        split = pa.array([_BEFORE_WORD.split(t) for t in texts.take(pa.array(odd)).to_pylist()], parts.type)
        parts = pa.concat_arrays([parts.take(pa.array(plain)), split])
        parts = parts.take(pa.array(np.argsort(np.concatenate([plain, odd]))))
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    chunks = [" " + c for c in coded.dictionary.to_pylist()]
    first = offsets[:-1]  # a text's first chunk has no space before it
    lead = codes[first]
    codes[first] = len(chunks) + np.arange(len(first))
    return codes, offsets, chunks + [chunks[c][1:] for c in lead]


def give_back(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``parts``; after each, and at the end, what Arrow has freed but kept goes back to the system.

    Python workers outlive their tasks. What they keep would otherwise add up to the
    memory of the executor's next stages.
    """
    for part in parts:
        yield part
        del part
        pa.default_memory_pool().release_unused()
    pa.default_memory_pool().release_unused()


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
