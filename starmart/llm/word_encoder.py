"""Exact token ids of whole texts from the ids of their words.

A tokenizer that drops white space never joins characters across it, so the ids of a text are the ids of
its white-space separated words in a row. Each worker process asks the tokenizers library for a word once
and then looks it up; the memory for that is bounded.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Letters that have one lower-case form and no composed one, then marks: two pieces for a tokenizer that splits
# texts by the pattern below.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@[-`{-~]*)")
_LETTERS_OR_MARKS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

MAX_WORDS = 700_000


def read_tokenizer(path: str) -> str:
    """The definition of a tokenizer that drops white space; other kinds are refused."""
    definition = Path(path).read_text(encoding="utf-8")
    if Tokenizer.from_str(definition).encode(" \n", add_special_tokens=False).ids:
        raise ValueError(f"{path} keeps white space, so the ids of a text aren't those of its words")
    return definition


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; ``table`` holds words known beforehand."""

    def __init__(self, definition: str, table: dict[str, bytes] | None = None, max_words: int = MAX_WORDS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._table = table or {}
        self._known: dict[str, bytes] = {"": b""}
        self._max_words = max_words
        self._parts: dict[str, bytes] | None = {} if _splits_plain_words(json.loads(definition)) else None
        if self._parts is not None:
            self._model = self._tokenizer.model
            self._id_bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
            byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
            self._as_bytes = {i: byte_level.pre_tokenize_str(chr(i))[0][0] for i in range(0xDF, 0x100)}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from one call of the library."""
        encoding = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, dtype="<u4").tobytes()
        ends = 4 * np.searchsorted(np.array(encoding.word_ids, dtype=np.int64), np.arange(len(words) + 1))
        bounds = ends.tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def _part(self, part: str) -> bytes:
        """The ids of a run of lower-case letters or of marks, which the vocabulary's merges alone decide."""
        ids = self._parts.get(part)
        if ids is None:
            tokens = self._model.tokenize(part if part.isascii() else part.translate(self._as_bytes))
            ids = self._parts[part] = b"".join([self._id_bytes[token.id] for token in tokens])
        return ids

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of words that aren't known yet."""
        known, others = self._known, words
        if self._parts is not None:
            if len(self._parts) > self._max_words // 2:
                self._parts.clear()
            others = []
            for word in words:
                plain = _PLAIN.fullmatch(word)
                if plain:
                    letters, marks = plain.groups()
                    ids = self._part(letters.lower()) if letters else b""
                    known[word] = ids + self._part(marks) if marks else ids
                else:
                    others.append(word)
        for start in range(0, len(others), 1_000):
            part = others[start : start + 1_000]
            known.update(zip(part, self.encode_words(part)))

    def encode(self, texts: pa.Array | Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none.

        Arrow splits the texts and numbers their distinct words, so Python sees each of these once.
        """
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.ascii_split_whitespace(column)
        coded = split.flatten().dictionary_encode()
        ids = self._lookup(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        words = coded.indices.to_numpy()
        ends = np.cumsum(lengths[words])
        # Each place of the result takes the id that lies as far behind its word's first id as the place does.
        shifts = (np.cumsum(lengths) - lengths)[words] - ends + lengths[words]
        held = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shifts, lengths[words])].tobytes()
        word_ends = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False))
        bounds = (4 * np.concatenate([[0], ends])[np.concatenate([[0], word_ends]).astype(np.int64)]).astype(np.int64).tolist()
        return [held[a:b] for a, b in zip(bounds, bounds[1:])]

    def _lookup(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; learns those that aren't known yet."""
        found = list(map(self._known.get, words))
        if self._table:
            found = [self._table.get(word) if ids is None else ids for word, ids in zip(words, found)]
        missing = [word for word, ids in zip(words, found) if ids is None]
        if not missing:
            return found
        if len(self._known) + len(missing) > self._max_words:
            self._known = {"": b""}
        self._learn(missing)
        learnt = self._known.__getitem__
        return [learnt(word) if ids is None else ids for word, ids in zip(words, found)]


def _splits_plain_words(definition: dict) -> bool:
    """Whether the tokenizer lower-cases a text and splits it into letters and marks before it merges bytes."""
    normalizer, splitter = definition["normalizer"] or {}, definition["pre_tokenizer"] or {}
    steps = splitter.get("pretokenizers", [])
    return (
        definition["model"]["type"] == "BPE"
        and [step["type"] for step in normalizer.get("normalizers", [])] == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _LETTERS_OR_MARKS}
        and not steps[1]["add_prefix_space"]
        and not steps[1]["use_regex"]
    )


@lru_cache(maxsize=2)
def worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process, which keeps its words from task to task."""
    return WordEncoder(definition)
