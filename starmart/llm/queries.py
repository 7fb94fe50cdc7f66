"""Jobs ``(spark, source_dir) -> DataFrame`` over the corpus tables, one per operator.

``source_dir`` holds Parquet tables ``documents`` (doc_id, text, lang, source) and ``labels`` (doc_id, quality,
toxic). Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    codec,
    languages,
    near_dedup,
    packing,
    personal_data,
    quality,
    token_counts,
    token_files,
    toxicity,
)
from starmart.sources.storage import new_work_dir

SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 4096


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/labels.parquet")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token pieces with the training sequence and the place there that each is packed into."""
    return pack_documents(documents(spark, source_dir))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0)
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(light, SEQUENCE_TOKENS)


def encoded_and_decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = tokenizer("word_bpe_49k.json")
    decoded = codec.decode_documents(codec.encode_documents(documents(spark, source_dir), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's context; begins a new cache."""
    cache = f"{new_work_dir(spark, 'token-counts')}/cache"
    counts = token_counts.count_tokens(documents(spark, source_dir), tokenizer("piece_bpe_32k.model"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every document's token ids to packed files and returns each one's place and checksum from them."""
    path = f"{new_work_dir(spark, 'tokens')}/store"
    token_files.write_token_files(documents(spark, source_dir), tokenizer("word_bpe_49k.json"), path, end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text counts and whether the quality rules keep it."""
    judged = quality.judge_quality(documents(spark, source_dir), labels(spark, source_dir))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def toxicity_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's expected severity of toxic language, and whether it counts as toxic."""
    return toxicity.grade_toxicity(documents(spark, source_dir), labels(spark, source_dir))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return near_dedup.near_duplicate_groups(documents(spark, source_dir)).select("doc_id", "group_id", "group_size")


def identified_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learnt from four fifths of the documents; the others are marked as held out."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = languages.train_language_model(docs.where(~held_out))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the rules find, and all spans with the model's."""
    docs = documents(spark, source_dir)
    found = personal_data.find_personal_data(docs, personal_data.train_span_model(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(personal_data.of_kind(F.col("base"), kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(personal_data.all_spans(F.col("base"), F.col("added"))).alias("spans"),
    )
