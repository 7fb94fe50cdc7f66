"""Encoding of texts to token ids and back through a table of distinct words.

Spark splits all texts into words and counts them. The frequent ones, as many as a table of bounded size
holds, are encoded once each, and the table goes to every worker, where the ids are joined back by position.
A word too rare for the table is encoded where it stands, once per worker process, so no word is left out and
no text crosses the network.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.arrow import map_batches
from starmart.llm.word_encoder import WordEncoder, read_tokenizer
from starmart.sources.storage import new_work_dir, write_relation

TABLE_WORDS = 200_000
# Rarer words whose ids a task keeps at most; it then forgets them and goes on.
TASK_WORDS = 100_000


def word_table(docs: DataFrame, tokenizer_path: str, max_words: int = TABLE_WORDS) -> DataFrame:
    """``word``, ``n`` (its count over all texts) and ``ids`` of the most frequent words, ``max_words`` at most.

    The least count is a power of two, so words of equal count are in or out together.
    """
    definition = read_tokenizer(tokenizer_path)
    words = (
        docs.select(F.explode(F.split("text", r"[ \t\n\x0B\f\r]+")).alias("word"))
        .where("word != ''")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    spark = docs.sparkSession
    counted = write_relation(words, f"{new_work_dir(spark, 'words')}/counts")
    sizes = counted.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()  # 64 rows at most
    least, held = 64, 0
    for power, n in sorted(sizes, reverse=True):
        if held + n > max_words:
            break
        least, held = power, held + n

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        encoder = WordEncoder(definition)
        return {"word": batch.column("word"), "n": batch.column("n"), "ids": encoder.encode_words(batch.column("word").to_pylist())}

    return map_batches(counted.where(F.col("n") >= float(2**least)), "word", encode, "word string, n long, ids binary")


def encode_documents(docs: DataFrame, tokenizer_path: str, max_words: int = TABLE_WORDS) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit numbers) of every whole text; null text has none.

    Empty texts have no ids. Repeated rows stay repeated. Other columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(
        {row.word: bytes(row.ids) for row in word_table(docs, tokenizer_path, max_words).select("word", "ids").toLocalIterator()}
    )
    encoders: list[WordEncoder] = []  # one for each copy of this function, that is for each task

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        if not encoders:
            encoders.append(WordEncoder(definition, table.value, TASK_WORDS))
        return {"doc_id": batch.column("doc_id"), "ids": encoders[0].encode(batch.column("text"))}

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "text", encode, "doc_id long, ids binary")


def pieces_by_id(tokenizer_path: str) -> list[str]:
    """The piece of each id, special ones included; ids that the vocabulary lacks have an empty one."""
    vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece
    return pieces


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``: each id is joined to its piece, and pieces are put in a row.

    Only for tokenizers without a decoder of their own, which the library decodes with a space between pieces.
    The vocabulary bounds the joined table.
    """
    if Tokenizer.from_file(tokenizer_path).decoder is not None:
        raise ValueError(f"{tokenizer_path} has a decoder of its own")
    pieces = pa.array(pieces_by_id(tokenizer_path), pa.string())

    def decode(batch: pa.RecordBatch) -> dict[str, object]:
        held = batch.column("ids")
        lengths = pc.divide(pc.binary_length(held), 4).to_pylist()
        ids = pa.Array.from_buffers(pa.uint32(), sum(lengths), [None, pa.py_buffer(b"".join(held.to_pylist()))])
        ends = [0]
        for n in lengths:
            ends.append(ends[-1] + n)
        rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(ids))
        return {"doc_id": batch.column("doc_id"), "ids": held, "decoded": pc.binary_join(rows, " ")}

    return map_batches(encoded.select("doc_id", "ids"), "ids", decode, "doc_id long, ids binary, decoded string")
