"""Token counts of texts, kept in a cache so that no text is encoded twice.

The cache is a Parquet folder with one row per text and tokenizer version: ``text_digest``,
``tokenizer_digest``, ``n_tokens``. A run joins the digests of its texts to it, encodes each distinct text that
is missing once, and appends the new counts. Runs may share a cache: two that add the same text at once leave
two equal rows, and readers take one.
"""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from starmart.llm.arrow import map_batches

_CHUNK = re.compile(" +[^ ]*")
_SPACE = "▁"  # how sentencepiece writes a space within pieces
MAX_CHUNKS = 1_000_000
_CACHE = "text_digest binary, tokenizer_digest string, n_tokens long"


class PieceCounter:
    """Counts the pieces of texts as sentencepiece would give them.

    Where no piece holds a space after another character, and texts aren't normalised, pieces never cross from
    a word to the space after it; counts of space-led words are then kept and added up.
    """

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        plain = spec.normalizer_spec.name == "identity" and spec.normalizer_spec.add_dummy_prefix
        apart = all(_SPACE not in piece.piece.lstrip(_SPACE) for piece in spec.pieces)
        own = any(piece.type == piece.USER_DEFINED for piece in spec.pieces)
        self._by_word = plain and apart and not own and not spec.normalizer_spec.remove_extra_whitespaces
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if not self._by_word:
            return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]
        return [self._count(text) for text in texts]

    def _count(self, text: str) -> int:
        if not text:
            return 0
        if _SPACE in text:
            return len(self._processor.encode(text))
        if "  " in text or text[0] == " " or text[-1] == " ":
            chunks = [chunk[1:] for chunk in _CHUNK.findall(" " + text)]
        else:
            chunks = text.split(" ")
        known = self._known
        missing = list(set(chunks).difference(known))
        if missing:
            if len(known) + len(missing) > MAX_CHUNKS:
                known.clear()
                missing = list(set(chunks))
            known.update(zip(missing, map(len, self._processor.encode(missing, num_threads=1))))
            known[""] = 1  # a single space at the end
        return sum(map(known.__getitem__, chunks))


class TextCounter:
    """Counts the ids that the tokenizers library gives, without special ones added."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_str(definition.decode())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def count(self, texts: list[str]) -> list[int]:
        return [len(x.ids) for x in self._tokenizer.encode_batch(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, from the cache at ``cache_path``.

    Null text counts as empty, with no tokens. Repeated rows stay repeated. Other columns are ignored. A cache
    that doesn't exist yet is begun. ``tokenizer_path``: a sentencepiece ``.model`` or a tokenizers ``.json``.
    """
    spark = docs.sparkSession
    model = Path(tokenizer_path).read_bytes()
    kind = PieceCounter if tokenizer_path.endswith(".model") else TextCounter
    version = hashlib.sha256(model).hexdigest()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("text_digest")

    def stored() -> DataFrame:
        return spark.read.schema(_CACHE).parquet(cache_path).where(F.col("tokenizer_digest") == version)

    wanted = texts.select("row", digest).groupBy("text_digest").agg(F.min("row").alias("row"))
    try:
        wanted = wanted.join(stored(), "text_digest", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    counters: list[PieceCounter | TextCounter] = []

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        if not counters:
            counters.append(kind(model))
        n = batch.num_rows
        return {
            "text_digest": batch.column("text_digest"),
            "tokenizer_digest": [version] * n,
            "n_tokens": counters[0].count(batch.column("text").to_pylist()),
        }

    missing = texts.join(wanted, "row").select("text_digest", "text")
    map_batches(missing, "text", count, _CACHE).write.mode("append").parquet(cache_path)
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_digest"))
    counts = stored().groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))
    return sizes.join(counts, "text_digest").select("doc_id", "n_bytes", "n_tokens")
