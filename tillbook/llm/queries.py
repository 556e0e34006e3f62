"""Ready-made jobs over stored tables: ``(spark, data_dir) -> DataFrame``.

Each job reads its whole table and applies one operator to it. Texts and token
lists are returned as digests, so that results stay small enough to compare.
The folder of tokenizer files is taken from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (byte_bpe, chat, language_id, lexical_search, nearest, packing, passages, quality,
                          secret_scan, simhash, token_counts, top_scores)
from tillbook.sources.tables import shared_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, with the session set up for long texts."""
    use_small_batches(spark)
    return read(spark, data_dir, "documents")


def use_small_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Hand Python at most ``rows`` rows at a time from now on.

    Spark's own limit of 10,000 is meant for short rows. With whole documents, a
    batch takes some 30 MB several times over in each worker and the executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(items: Column) -> Column:
    return F.array_join(items, ",")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(read_texts(spark, data_dir).select("doc_id", "text"), ranks)
    both = byte_bpe.decode(encoded.select("doc_id", "ids"), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(byte_bpe.ids_text(F.col("ids")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 1024 tokens."""
    pieces = packing.pack(read_texts(spark, data_dir), tokenizer_file("byte_bpe_50k.json"),
                          tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses because their passage repeats somewhere."""
    docs = passages.remove_repeats(read_texts(spark, data_dir).select("doc_id", "text"))
    return docs.select("doc_id", "passages.n_words", "passages.n_removed",
                       F.sha2("passages.kept", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    The quarter marked ``held_out`` took no part in the learning and shows how
    well the model does.
    """
    docs = read_texts(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    found = simhash.near_duplicates(read_texts(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected grade of every document: 0 toxic, 1 poor, 2 good.

    The model learns from the rated documents. ``p_clean`` is the chance of
    grade 1 or better, ``p_good`` that of grade 2; ``selected`` marks documents
    that are more likely good than not.
    """
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    keyed = docs.withColumn("text_key", quality.text_key(F.col("text")))
    rated = keyed.join(read(spark, data_dir, "labels").select("doc_id", rating.alias("grade")), "doc_id")
    graded = quality.grade(docs, quality.fit(rated, key="text_key"))
    tail = F.col("quality.tails")
    return graded.select("doc_id", "quality.expected_grade", F.get(tail, F.lit(0)).alias("p_clean"),
                         F.get(tail, F.size(tail) - 1).alias("p_good")).withColumn(
                             "selected", F.coalesce(F.col("p_good") >= 0.5, F.lit(False)))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials, with counts by kind."""
    found = secret_scan.scan(read_texts(spark, data_dir))
    base = [name for name, _, _ in secret_scan.KINDS[:secret_scan.BASE_KINDS]]

    def listed(spans: Column) -> Column:
        return _joined(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th one, by a graph index over all."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest.search_index(nearest.build_index(vectors), vectors.where(F.col("vec_id") % 20 == 0))


def highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th vector with all others."""
    return top_scores.exact_top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def count_document_tokens(spark: SparkSession, data_dir: str, cache: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document; ``over_limit`` marks those of more than ``limit`` tokens.

    ``cache`` is the folder of counts from earlier runs; without it, a new one is begun.
    """
    docs = read_texts(spark, data_dir).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"),
                                        cache or f"{shared_dir(spark)}/token-counts-{uuid.uuid4().hex}",
                                        normalise=token_counts.one_space)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item, by weighted terms."""
    return lexical_search.search(lexical_search.build_index(read_texts(spark, data_dir)), read(spark, data_dir, "benchmark"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted text.

    ``turns_sha256`` covers every role and text, ``loss_sha256`` the texts under
    the loss mask, ``formatted_chars`` the formatted text.
    """
    parts = chat.format_trees(chat.as_chains(conversations))
    kind = parts.schema["tree_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parts arrive in order; a conversation is never held as a whole."""
        conversation, turns, loss, counts, names = None, None, None, None, []

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(
                (conversation, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]), names)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            names = [batch.column(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for part in batch.to_pylist():
                if turns is None or part["tree_id"] != conversation:
                    if turns is not None:
                        yield done()
                    conversation, turns, loss, counts = part["tree_id"], hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                text = part["text"]
                for role, said in chat.parse(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for span in part["loss"]:
                    said = chat.unescape(text[span["start"]:span["end"]])
                    loss.update(said.encode())
                    counts[1] += len(said)
                counts[2] += len(text)
        if turns is not None:
            yield done()

    return parts.repartition("tree_id").sortWithinPartitions("tree_id", "part").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
