"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and works on all rows that the one
before it kept. Between stages, documents are written as Parquet under the
session's shared folder, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import language_id, packing, passages, secret_scan, simhash
from tillbook.llm.queries import read, tokenizer_file, use_small_batches
from tillbook.sources.tables import shared_dir


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with its text replaced by another column, and its length brought up to date."""
    out = docs.withColumn("text", F.col(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """State the language of every document that has none, and drop those without any.

    A stated ``lang`` stays; a null or undetermined one becomes the language that
    the text is most like. Null and empty texts and those without a letter are
    dropped. Repeated rows are treated alike; an empty table gives no rows.
    """
    use_small_batches(spark)
    model = language_id.fit(docs)
    if not model.families:  # without labels to learn from, every text would be undetermined
        return docs.where(language_id.has_letter(F.col("text")))
    found = language_id.identify(docs, model, out="_language")
    guess = F.col("_language.lang_pred")
    stated = F.coalesce(F.when(F.col("lang") != language_id.UNDETERMINED, F.col("lang")), guess)
    return found.where(guess != language_id.UNDETERMINED).withColumn("lang", stated).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return simhash.keep_one_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that repeat anywhere; texts that lose nothing keep their white space."""
    found = passages.remove_repeats(docs, out="_passages")
    text = F.when(F.col("_passages.n_removed") > 0, F.col("_passages.kept")).otherwise(F.col("text"))
    return _with_text(found.withColumn("_text", text), "_text").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark. Null and empty texts and repeated rows all stay; an empty table gives no rows."""
    found = secret_scan.scan(docs, out="_secrets", keep=tuple(docs.columns))
    text = secret_scan.redact(F.col("text"), F.col("_secrets"))
    return _with_text(found.withColumn("_text", text), "_text").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, one row per piece.

    A null or empty text is its end mark alone; repeated rows are documents each; an empty table gives no rows.
    """
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    folder = f"{shared_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
