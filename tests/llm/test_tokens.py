"""Token operators against the tokenizer libraries themselves, odd texts included."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import codec, packing, token_counts, token_files
from starmart.llm.word_encoder import WordEncoder, read_tokenizer

TEXTS = ["The cat's hat.", None, "", "  two  spaces\n\nand lines ", "ΑΣ İß é é \x1c\x1f\xa0x", "<|endoftext|> <|ENDOFTEXT|>", "word " * 3000, "The cat's hat."]


@pytest.fixture(scope="module")
def word_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    # The column "ids" clashes with one of the operators' own.
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def expected(word_path):
    tokenizer = Tokenizer.from_file(word_path)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


def _ids(held):
    return np.frombuffer(bytes(held), "<u4").tolist()


def test_words_with_a_small_memory_encode_alike(word_path, expected):
    encoder = WordEncoder(read_tokenizer(word_path), max_words=2)
    assert [_ids(encoder.encode([text])[0]) for text in TEXTS] == expected


@pytest.mark.parametrize("table_words", [0, 100])
def test_codec_round_trip(docs, word_path, expected, table_words):
    decoded = codec.decode_documents(codec.encode_documents(docs, word_path, table_words), word_path)
    rows = {row.doc_id: row for row in decoded.collect()}
    tokenizer = Tokenizer.from_file(word_path)
    for i, ids in enumerate(expected):
        assert _ids(rows[i].ids) == ids
        assert rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("bits", [1, 5, 13, 16, 17, 32])
def test_packed_bits_give_any_range_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 70_001)
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    for start, n in ((0, 70_001), (3, 5), (65_530, 100), (70_000, 1), (7, 0)):
        assert token_files.unpack_bits(packed, bits, start, n).tolist() == ids[start : start + n].tolist()


def test_token_files_keep_order_and_ids(spark, docs, word_path, expected, tmp_path):
    token_files.write_token_files(docs.orderBy(F.desc("doc_id")), word_path, f"{tmp_path}/store", end_id=1)
    rows = token_files.read_token_files(spark, f"{tmp_path}/store").orderBy("start").collect()
    assert [_ids(row.ids) for row in rows] == [[*ids, 1] for ids in expected]
    stream = [i for ids in expected for i in [*ids, 1]]
    assert token_files.read_token_range(spark, f"{tmp_path}/store", 3, 3005).tolist() == stream[3:3008]


def test_counts_match_the_library_and_fill_the_cache(spark, docs, tmp_path):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), f"{tmp_path}/cache"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = {i: len(library.encode(text or "")) for i, text in enumerate(TEXTS)}
    for _ in range(2):
        counted = token_counts.count_tokens(docs, path, cache)
        assert {row.doc_id: row.n_tokens for row in counted.collect()} == expected
        assert spark.read.parquet(cache).count() == len({text or "" for text in TEXTS})


def test_pieces_fill_sequences_without_gaps(docs, word_path, expected):
    pieces = packing.token_pieces(docs, word_path, 64, end_id=0).select("doc_id", "piece", "length", F.crc32("ids").alias("crc"))
    rows = packing.pack_pieces(pieces, 64).collect()
    assert len(rows) == sum(-(-(len(ids) + 1) // 64) for ids in expected)
    for row in rows:
        part = np.array([*expected[row.doc_id], 0][row.piece * 64 :][:64], "<u4")
        assert (row.length, row.crc) == (len(part), zlib.crc32(part.tobytes()))
    for sequence in {row.sequence_id for row in rows}:
        held = sorted((row.offset, row.length) for row in rows if row.sequence_id == sequence)
        assert [offset for offset, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 64
    assert packing.pack_pieces(pieces.limit(0), 64).isEmpty()


def test_a_child_keeps_each_piece_once():
    chance = packing.random.Random(3)
    lengths = [chance.randint(1, 100) for _ in range(300)]
    parents = [packing.best_fit(chance.sample(range(300), 300), lengths, 100, []) for _ in range(2)]
    child = packing.cross(*parents, lengths, 100, chance)
    assert sorted(i for held in child for i in held) == list(range(300))
    assert all(sum(lengths[i] for i in held) <= 100 for held in child)
