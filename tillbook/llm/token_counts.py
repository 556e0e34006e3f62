"""Token counts of texts, where no content is ever tokenized twice.

A stored table, the cache, holds the count of every content seen so far under
two digests: that of the content and that of the tokenizer. Texts are joined to
it by digest. Only contents that it lacks are tokenized, once each, and their
counts are appended for the next run.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.chunks import distinct_chunks, one_array, slices, text_bytes
from tillbook.llm.columns import free_name
from tillbook.sources.tables import shared_dir

CACHE = "content binary, n_tokens long, version string"
_FEW_CONTENTS = 100_000  # digests of 32 bytes that every executor may hold
_SLICE_BYTES = 2 << 20  # of text that is tokenized at once
_KNOWN_BYTES = 32 << 20  # of chunks whose counts a worker remembers


def one_space(text: Column) -> Column:
    """White space brought to single spaces, for tokenizers that drop it."""
    return F.btrim(F.regexp_replace(text, "[ \t\r\n]{2,}|[\t\r\n]", " "))  # single spaces need no change


def tokenizer_version(tokenizer_json: str) -> str:
    """Digest of the tokenizer file and of the library's version."""
    with open(tokenizer_json, "rb") as f:
        return hashlib.sha256(tokenizers.__version__.encode() + b"\n" + f.read()).hexdigest()


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file gives them, special strings included.

    Most tokenizers never join text across a space that stands before a word.
    Texts are cut there, so that a word is tokenized once for many texts.
    """

    def __init__(self, tokenizer_json: str, across_spaces: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.across_spaces = across_spaces
        self.known: dict[str, int] = {}
        self.room = _KNOWN_BYTES

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _chunks(self, chunks: list[str]) -> np.ndarray:
        new = [c for c in dict.fromkeys(chunks) if c not in self.known]
        fresh = dict(zip(new, self._encoded(new)))
        counts = np.fromiter((fresh[c] if c in fresh else self.known[c] for c in chunks), np.int64, len(chunks))
        for chunk, count in fresh.items():
            size = 100 + 4 * len(chunk)
            if size <= self.room:
                self.known[chunk] = count
                self.room -= size
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        if self.across_spaces:
            return np.array(self._encoded([t or "" for t in texts.to_pylist()]), np.int64)
        codes, offsets, chunks = distinct_chunks(texts)
        return np.add.reduceat(self._chunks(chunks)[codes], offsets[:-1])


@lru_cache(maxsize=2)
def token_counter(tokenizer_json: str, across_spaces: bool) -> TokenCounter:
    return TokenCounter(tokenizer_json, across_spaces)


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """The stored counts of one tokenizer version, each content once."""
    rows = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version)
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _append_missing(contents: DataFrame, tokenizer_json: str, cache: str, version: str, across_spaces: bool) -> None:
    """Count the tokens of every content that the cache lacks, once each, and store them."""
    spark = contents.sparkSession
    shared_dir(spark)
    # An append of no rows makes the folder on first use.
    spark.createDataFrame([], CACHE).write.mode("append").partitionBy("version").parquet(cache)
    missing = (contents.select("content").distinct().join(read_cache(spark, cache, version), "content", "left_anti")
               .checkpoint())
    count = missing.count()
    if not count:
        return
    if count <= _FEW_CONTENTS:  # only the missing texts are shuffled
        contents = contents.join(F.broadcast(missing), "content", "left_semi")
    texts = contents.groupBy("content").agg(F.first("text").alias("text"))  # copies meet before the shuffle
    if count > _FEW_CONTENTS:
        texts = texts.join(missing, "content")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_json, across_spaces)
        for batch in batches:
            found = one_array(batch.column(1))
            for start, end in slices(text_bytes(found), _SLICE_BYTES):
                counts = counter.count(found.slice(start, end - start))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(counts)],
                                                 ["content", "n_tokens"])

    (texts.select("content", "text").mapInArrow(counted, "content binary, n_tokens long")
     .withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(cache))


def count_tokens(docs: DataFrame, tokenizer_json: str, cache: str, text: str = "text", out: str = "n_tokens",
                 normalise: Callable[[Column], Column] | None = None, across_spaces: bool = False) -> DataFrame:
    """All rows of ``docs`` with ``out``, the number of tokens of their whole text.

    ``cache`` is a folder that all executors reach; it is made on first use and
    may serve many tables and tokenizers. A run that is cut off leaves it as it
    was, and counts that two runs store at once are read as one. ``normalise``
    brings texts to a form with the same number of tokens, so that more of them
    share a count (see ``one_space``). Set ``across_spaces`` for tokenizers whose
    tokens may span a space before a word: their texts are never cut.

    A null text counts as empty. Repeated rows all stay; other columns are
    kept, but an older column ``out`` is replaced. An empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    content = normalise(content) if normalise else content
    digest = F.unhex(F.sha2(content, 256))
    version = tokenizer_version(tokenizer_json)
    _append_missing(docs.select(digest.alias("content"), content.alias("text")), tokenizer_json, cache, version,
                    across_spaces)
    key, rest = free_name(docs, "content_digest"), [c for c in docs.columns if c != out]
    stored = read_cache(docs.sparkSession, cache, version).select(F.col("content").alias(key), F.col("n_tokens").alias(out))
    return docs.select(*rest, digest.alias(key)).join(stored, key, "left").drop(key)
