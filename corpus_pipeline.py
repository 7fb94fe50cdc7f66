"""Makes training sequences of a raw corpus, in stages that each store what they keep.

``STAGES`` lists ``(name, function)``; a function takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next one's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import languages, line_dedup, near_dedup, quality, queries
from starmart.sources.storage import new_work_dir, write_relation


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality.keep_good(docs, queries.labels(spark, source_dir))


def identified_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents in no known language, and fills in missing languages."""
    return languages.keep_identified(docs, languages.train_language_model(docs))


def documents_without_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Deletes passages that an earlier document has; documents of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs)
    changed = F.col("removed_words") > 0
    left = cut.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.when(changed, F.char_length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_dedup.keep_one_of_each_group(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("language identification", identified_documents),
    ("line deduplication", documents_without_repeats),
    ("near-duplicates", distinct_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``source_dir``."""
    work, docs = new_work_dir(spark, "corpus"), queries.documents(spark, source_dir)
    for i, (_, stage) in enumerate(STAGES):
        docs = write_relation(stage(spark, docs, source_dir), f"{work}/stage{i}")
    return docs
