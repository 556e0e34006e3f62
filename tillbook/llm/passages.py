"""Removing passages that repeat anywhere in a corpus, by super-k-mers.

A window is a run of ``window`` words. Its minimiser is the smallest hash among
its short word groups, so equal windows have equal minimisers, and neighbouring
windows mostly share one. All consecutive windows with the same minimiser
travel as one string of words to the minimiser's bucket. There the windows are
sorted by content and counted.

No bucket fills up with what many texts share. A sample that grows with the
corpus shows which word groups and windows are frequent. Frequent word groups
come last in the order of hashes, so a common line draws no bucket full of its
different surroundings. Frequent windows are known to repeat wherever they are
met and aren't sent at all. Of the rest, equal strings within a block of texts
are sent once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.chunks import gather, give_back, one_array
from tillbook.llm.columns import free_name
from tillbook.sources.tables import shared_dir

GROUP = 3  # words whose hashes compete to be the minimiser
_BLOCK_BYTES = 1 << 19  # of text that is hashed at once
_SHARED_BYTES = 6 << 20  # of text whose equal strings are sent once
_WORDS_AT_ONCE = 1 << 16  # whose bytes are hashed together
_BUCKET_BYTES = 4 << 20  # of strings, on average
_SAMPLED = 1 / 2000  # of the texts at least; what 12,000 texts share is then in about 6 of the sample
_MOST_FREQUENT = 1 << 20  # groups and windows that every task gets, at most 24 bytes each

_RNG = np.random.default_rng(7)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[[0x20, 0x0A]] = 0
_STEP, _STEP_TOO, _MIX = (np.uint64(x | 1) for x in _RNG.integers(1 << 60, 1 << 63, 3))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """Word places and hashes of texts whose words are parted by single bytes.

    ``lines`` is joined by line breaks; words within a line by spaces.
    """

    def __init__(self, lines: list[bytes]) -> None:
        self.data = b"\n".join(lines) + b"\n"
        raw = np.frombuffer(self.data, np.uint8)
        self.ends = np.flatnonzero((raw == 0x20) | (raw == 0x0A))
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        last = raw[self.ends] == 0x0A
        self.line = np.cumsum(last) - last
        self.first = np.concatenate([[0], np.flatnonzero(last) + 1])  # each line's first word
        lengths = self.ends - self.starts + 1
        powers = _powers(_STEP, int(lengths.max()))
        self.hashes = np.empty(len(lengths), np.uint64)
        for a in range(0, len(lengths), _WORDS_AT_ONCE):
            b = min(a + _WORDS_AT_ONCE, len(lengths))
            first = self.starts[a]
            codes = _BYTE_CODES[raw[first:self.ends[b - 1] + 1]]
            codes *= powers[np.arange(len(codes)) - np.repeat(self.starts[a:b] - first, lengths[a:b])]
            self.hashes[a:b] = np.add.reduceat(codes, self.starts[a:b] - first)
        self.hashes = _mixed(self.hashes)

    def runs(self, n: int, step: np.uint64) -> np.ndarray:
        """A hash of each run of ``n`` words, by its first word."""
        count = len(self.hashes)
        if count < n:
            return np.zeros(0, np.uint64)
        power = _powers(step, count)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * power, dtype=np.uint64)])
        back = _powers(np.uint64(pow(int(step), -1, 1 << 64)), count - n + 1)  # as if the run came first
        return _mixed((total[n:] - total[:-n]) * back)

    def windows(self, n: int) -> np.ndarray:
        """First words of the runs of ``n`` words that lie in one line."""
        if len(self.line) < n:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.line[n - 1:] == self.line[:len(self.line) - n + 1])

    def texts(self, at: np.ndarray, n: int) -> Iterator[bytes]:
        """The runs of ``n`` words that start at ``at``."""
        for start, end in zip(self.starts[at].tolist(), self.ends[at + n - 1].tolist()):
            yield self.data[start:end]

    def digests(self, at: np.ndarray, n: int) -> np.ndarray:
        """Digests of the runs' texts, as two numbers each."""
        return np.frombuffer(b"".join(md5(t).digest() for t in self.texts(at, n)), np.int64).reshape(-1, 2)


@dataclass(frozen=True)
class Frequent:
    """Hashes of frequent word groups and windows, each in order, and the windows' digests."""

    groups: np.ndarray
    windows: np.ndarray
    digests: np.ndarray

    def holds(self, words: Words, at: np.ndarray, window: int) -> np.ndarray:
        """Which of the windows at ``at`` are frequent."""
        found = np.zeros(len(at), bool)
        if len(at) and len(self.windows):
            hashes = words.runs(window, _STEP)[at]
            place = np.minimum(np.searchsorted(self.windows, hashes), len(self.windows) - 1)
            maybe = np.flatnonzero(self.windows[place] == hashes)
            found[maybe] = (words.digests(at[maybe], window) == self.digests[place[maybe]]).all(axis=1)
        return found


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _order(words: Words, common: np.ndarray) -> np.ndarray:
    """Hashes of word groups with the common ones moved to the upper half."""
    groups = words.runs(GROUP, _STEP)
    half = groups >> np.uint64(1)
    if len(common) and len(groups):
        at = np.minimum(np.searchsorted(common, groups), len(common) - 1)
        half |= (common[at] == groups).astype(np.uint64) << np.uint64(63)
    return half


def _stretches(words: Words, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of every stretch of neighbouring windows."""
    line = words.line[at]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1] + 1) | (line[1:] != line[:-1]))[:len(at)])
    return at[first], np.diff(np.append(first, len(at))) + window - 1


def _super_kmers(words: Words, at: np.ndarray, window: int,
                 common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first word and number of words of every super-k-mer of the windows at ``at``."""
    if not len(at):
        return np.zeros(0, np.uint64), at, at
    least = _sliding_min(_order(words, common), window - GROUP + 1)[at]
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)
    firsts = np.flatnonzero(new)
    counts = np.diff(np.append(firsts, len(at)))
    return least[firsts], at[firsts], counts + window - 1


def _blocks(texts: list[bytes], size: int) -> Iterator[tuple[int, int]]:
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _plain(text: str) -> bytes:
    """The text's words, parted by ASCII white space, joined by single spaces."""
    return b" ".join(text.encode().split())


def _sent(keys: list[bytes], texts: list[bytes], window: int, buckets: int, frequent: Frequent) -> Iterator[tuple]:
    """Rows of strings by bucket, and of spans already known to repeat."""
    known: dict[bytes, int] = {}
    codes, minima = [], []
    strings, repeated = [], []  # text, first word and number of words
    for a, b in _blocks(texts, _BLOCK_BYTES):
        words = Words(texts[a:b])
        at = words.windows(window)
        often = frequent.holds(words, at, window)
        least, first, size = _super_kmers(words, at[~often], window, frequent.groups)
        codes += [known.setdefault(words.data[s:e], len(known)) for s, e in zip(
            words.starts[first].tolist(), words.ends[first + size - 1].tolist())]
        minima.append(least)
        for found, (word, count) in ((strings, (first, size)), (repeated, _stretches(words, at[often], window))):
            line = words.line[word]
            found.append(np.stack([line + a, word - words.first[line], count]))
    if not minima:
        return
    code, least = np.array(codes, np.int64), np.concatenate(minima)
    owner, start, size = np.concatenate(strings, axis=1)
    digests = np.frombuffer(b"".join(keys), "S16")
    often = np.bincount(code, minlength=1) > 1
    local = np.concatenate([*repeated, np.stack([owner, start, size])[:, often[code]]], axis=1)
    for i in range(0, local.shape[1], 20_000):
        text, first, count = local[:, i:i + 20_000]
        own = digests[text].tobytes()
        yield (zlib.crc32(own) % buckets, None, own, first.astype("<i4").tobytes(), (first + count).astype("<i4").tobytes())
    _, single = np.unique(code, return_index=True)
    if not len(single):
        return
    bucket = (least[single] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    single, bucket = single[order], bucket[order]
    place = np.where(often[code[single]], -1, start[single]).astype("<i4")
    texts_sent = list(known)
    pack = zstandard.ZstdCompressor(level=3)
    cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
    for a, b in zip(cuts, cuts[1:]):
        lines = pack.compress(b"\n".join([texts_sent[c] for c in code[single[a:b]].tolist()]))
        yield int(bucket[a]), lines, digests[owner[single[a:b]]].tobytes(), place[a:b].tobytes(), None


def _equal_windows(words: Words, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the windows that puts equal ones side by side, and where new ones begin.

    Hashes find the equal windows; their words are then compared, so that no
    clash of hashes passes for a repetition.
    """
    hashes = words.runs(window, _STEP)[at]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[:len(at)]
    alike = np.flatnonzero(~new)
    clash = [i for i, one, other in zip(alike.tolist(), words.texts(at[order[alike]], window),
                                        words.texts(at[order[alike - 1]], window)) if one != other]
    firsts = np.append(np.flatnonzero(new), len(at))
    for group in np.unique(np.searchsorted(firsts, clash, "right") - 1).tolist() if clash else ():
        a, b = firsts[group:group + 2]
        texts = list(words.texts(at[order[a:b]], window))
        by_text = sorted(range(b - a), key=texts.__getitem__)
        order[a:b] = order[a:b][by_text]
        new[a + 1:b] = [texts[i] != texts[j] for i, j in zip(by_text, by_text[1:])]
    return order, new


def _counted(strings: list[bytes], places: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Spans of repeated windows: index of the string, first word, end word."""
    known: dict[bytes, int] = {}
    code = np.array([known.setdefault(s, len(known)) for s in strings])
    weight = np.bincount(code, np.where(places < 0, 2, 1))
    words = Words(list(known))
    at = words.windows(window)
    order, new = _equal_windows(words, at, window)
    group = np.cumsum(new) - 1
    total = np.bincount(group, weight[words.line[at[order]]])
    repeated = np.zeros(len(at), bool)
    repeated[order] = total[group] > 1
    first, size = _stretches(words, at[repeated], window)
    if not len(first):
        return first, first, first
    line = words.line[first]
    first = first - words.first[line]
    # Every string with a place of its own gets the spans of its text.
    offsets = np.searchsorted(line, np.arange(len(known) + 1))
    placed = np.flatnonzero(places >= 0)
    found, ends = gather(np.stack([first, first + size], axis=1), offsets, code[placed])
    index = np.repeat(placed, np.diff(ends))
    return index, found[:, 0] + places[index], found[:, 1] + places[index]


def _frequent(docs: DataFrame, count: int, sample_docs: int, window: int) -> Frequent:
    """Word groups and windows that over 1 in 500 sampled texts hold; in a large corpus, rarer ones too."""
    share = min(1.0, max(sample_docs / max(count, 1), _SAMPLED))
    sample = docs.select("text").sample(share, seed=1)
    often = max(4, sample_docs // 500)

    def frequent(parts: Callable[[Words], Iterator[list[np.ndarray]]], columns: list[str]) -> pa.Table:
        def all_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for plain in filter(None, (_plain(text.as_py()) for text in batch.column(0))):
                    for found in parts(Words([plain])):
                        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], columns)

        counts = sample.mapInArrow(all_parts, ", ".join(f"{c} long" for c in columns)).groupBy(*columns).count()
        return counts.where(F.col("count") > often).orderBy(F.desc("count")).limit(_MOST_FREQUENT).toArrow()

    groups = np.sort(frequent(lambda words: [[np.unique(words.runs(GROUP, _STEP))]], ["h"])["h"].to_numpy().view(np.uint64))

    def windows(words: Words) -> Iterator[list[np.ndarray]]:
        """Only windows of nothing but frequent groups can be frequent."""
        at = words.windows(window)
        if len(at):
            at = at[_sliding_min(np.isin(words.runs(GROUP, _STEP), groups), window - GROUP + 1)[at]]
            hashes, first = np.unique(words.runs(window, _STEP)[at], return_index=True)
            for i in range(0, len(first), 50_000):
                yield [hashes[i:i + 50_000], *words.digests(at[first[i:i + 50_000]], window).T.copy()]

    hashes, *digests = (c.to_numpy() for c in frequent(windows, ["h", "a", "b"]).select(["h", "a", "b"]).columns)
    order = np.argsort(hashes.view(np.uint64))
    return Frequent(groups, hashes.view(np.uint64)[order], np.stack(digests, axis=1)[order])


def _keep(text: str | None, spans: list[int] | None) -> tuple[str, int, int]:
    words = (text or "").encode().split()
    drop = np.zeros(len(words), bool)
    for span in spans or ():
        drop[span >> 32:span & 0xFFFFFFFF] = True
    kept = words if not spans else [words[i] for i in np.flatnonzero(~drop).tolist()]
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)


def remove_repeats(docs: DataFrame, text: str = "text", window: int = 35, out: str = "passages",
                   sample_docs: int = 3000) -> DataFrame:
    """Add ``out``: a struct of the ``kept`` text, ``n_words`` and ``n_removed``.

    A word is removed if it lies in a run of ``window`` words that also starts
    anywhere else in the table, the same text included; all copies go. Words are
    parted by ASCII white space and otherwise taken as they are; ``kept`` joins
    what is left by single spaces. Windows are judged on the input.

    A null, empty or shorter text loses nothing; null gives an empty ``kept``.
    All rows stay; repeated rows repeat each other. An empty table gives none.
    A sample of ``sample_docs`` texts, or 1 in 2,000 if that is more, only decides
    how the work is shared out.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop(out)
    own, found = free_name(docs, "text_key"), free_name(docs, "repeated_spans")
    keyed = docs.withColumn(own, F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))))
    texts = keyed.select(F.col(own).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    count, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    buckets = max(8, 3 * (size or 0) // _BUCKET_BYTES)
    frequent = _frequent(texts, count, sample_docs, window)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lines = [], []
            held = 0
            for key, value in zip(batch.column(0), batch.column(1)):
                plain = _plain(value.as_py())
                if plain.count(b" ") + 1 >= window:
                    keys.append(key.as_py())
                    lines.append(plain)
                    held += len(plain)
                if held >= _SHARED_BYTES:
                    yield from rows(keys, lines)
                    keys, lines, held = [], [], 0
            yield from rows(keys, lines)

    names = ["bucket", "lines", "keys", "starts", "ends"]

    def rows(keys: list[bytes], lines: list[bytes]) -> Iterator[pa.RecordBatch]:
        sent = list(_sent(keys, lines, window, buckets, frequent))
        if sent:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                zip(*sent), [pa.int64()] + [pa.binary()] * 4)], names)

    def count_bucket(group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        strings, keys, starts, done = [], [], [], []
        for row in group.select(names[1:]).to_pylist():
            if row["lines"] is None:
                done.append((row["keys"], np.frombuffer(row["starts"], "<i4"), np.frombuffer(row["ends"], "<i4")))
            else:
                strings += unpack.decompress(row["lines"]).split(b"\n")
                keys.append(row["keys"])
                starts.append(np.frombuffer(row["starts"], "<i4"))
        if strings:
            index, first, end = _counted(strings, np.concatenate(starts).astype(np.int64), window)
            done.append((np.frombuffer(b"".join(keys), "S16")[index].tobytes(), first, end))
        key = b"".join(k for k, _, _ in done)
        first, end = (np.concatenate([d[i] for d in done]).astype(np.int64) for i in (1, 2))
        return pa.table({"key": pa.Array.from_buffers(pa.binary(16), len(first), [None, pa.py_buffer(key)]).cast(
            pa.binary()), "span": pa.array(first << 32 | end)})

    # Stored before the join: Spark can then split the rows of a text with very many copies.
    spans = (texts.mapInArrow(lambda batches: give_back(send(batches)), "bucket long, lines binary, keys binary, starts binary, ends binary")
             .groupBy("bucket").applyInArrow(count_bucket, "key binary, span long")
             .groupBy("key").agg(F.collect_set("span").alias(found))
             .withColumnRenamed("key", own).checkpoint())

    @F.arrow_udf("struct<kept:string,n_words:bigint,n_removed:bigint>")
    def keep(values: pa.Array, gone: pa.Array) -> pa.Array:
        done = [_keep(t.as_py(), s.as_py()) for t, s in zip(one_array(values), one_array(gone))]
        kept, words, removed = zip(*done) if done else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
            ["kept", "n_words", "n_removed"])

    return keyed.join(spans, own, "left").withColumn(out, keep(text, found)).drop(own, found)
