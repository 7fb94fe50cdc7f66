"""Languages of words and texts by a linear-chain conditional random field.

Each word has features: its first and last letters, its letter pairs and triples, and the languages whose lexicon has
it. Forward-backward weighs them with learned transitions between the languages of neighbouring words, so a word that
could be of several languages follows its neighbours, and passages in another language stand out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrow import map_arrow, map_batches, small_batches
from starmart.llm.columns import let, words

# The model is fitted to about so many texts of each language, twice as many at most, and to one passage of each.
FITTED_TEXTS = 600
PASSAGE_WORDS = 40
LEXICON_WORDS = 2_000
BUCKETS = 1 << 15
KEPT_WORDS = 500_000
UNDETERMINED = "und"
MIN_SCORE = 0.3
_WORD = re.compile(r"[^\W\d_]+")
_RESULT = "doc_id long, lang_pred string, score double, runs array<struct<lang: string, start: int, n: int>>"


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: dict[str, tuple[int, ...]]  # numbers of the languages that have the word
    weights: np.ndarray  # feature bucket, language
    transitions: np.ndarray  # language, next language


def features(word: str, lexicon: dict[str, tuple[int, ...]]) -> list[int]:
    """Buckets of a lower-case word's features."""
    marked = f"<{word}>"
    names = [f"^{word[:n]}" for n in (1, 2, 3)] + [f"{word[-n:]}$" for n in (1, 2, 3)]
    names += [marked[i : i + n] for n in (2, 3) for i in range(len(marked) - n + 1)]
    names += [f"lexicon {i}" for i in lexicon.get(word, ())]
    return [crc32(name.encode()) % BUCKETS for name in names]


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Chances of each word's labels, expected label pairs, and the log of the normalisers' sum over all sequences.

    ``scores``: a row for each word, sequence after sequence; ``lengths``: of the sequences, longest first, none empty.
    """
    top = scores.max(axis=1, keepdims=True)
    emitted, move = np.exp(scores - top), np.exp(transitions)
    starts = np.cumsum(lengths) - lengths
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(1, lengths[0] + 1))
    ahead, behind = np.empty_like(emitted), np.ones_like(emitted)
    log_total = float(top.sum())
    held = np.ones((len(lengths), scores.shape[1]))
    for t, n in enumerate(active):
        at = starts[:n] + t
        held = emitted[at] if t == 0 else (held[:n] @ move) * emitted[at]
        total = held.sum(axis=1, keepdims=True)
        log_total += float(np.log(total).sum())
        held = held / total
        ahead[at] = held
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        back = (emitted[at] * behind[at]) @ move.T
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
    chances = ahead * behind
    chances /= chances.sum(axis=1, keepdims=True)
    inner = np.ones(len(scores), bool)
    inner[starts] = False
    after = np.flatnonzero(inner)
    pairs = np.zeros_like(move)
    for start in range(0, len(after), 100_000):
        at = after[start : start + 100_000]
        both = ahead[at - 1][:, :, None] * move[None] * (emitted[at] * behind[at])[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return chances, pairs, log_total


def fit(passages: list[tuple[str, list[str]]], steps: int = 60) -> LanguageModel:
    """Train on ``(language, words)`` passages, joined in threes so that languages change within a sequence."""
    languages = sorted({language for language, _ in passages})
    number = {language: i for i, language in enumerate(languages)}
    counts: dict[str, Counter] = defaultdict(Counter)
    for language, held in passages:
        counts[language].update(held)
    lexicon: dict[str, tuple[int, ...]] = {}
    for language in languages:
        for word, n in counts[language].most_common(LEXICON_WORDS):
            if n > 1:
                lexicon[word] = (*lexicon.get(word, ()), number[language])
    order = np.random.default_rng(0).permutation(len(passages))
    groups = sorted((order[i : i + 3] for i in range(0, len(order), 3)), key=lambda g: -sum(len(passages[i][1]) for i in g))
    lengths = np.array([sum(len(passages[i][1]) for i in group) for group in groups])
    told = np.array([number[passages[i][0]] for group in groups for i in group for _ in passages[i][1]])
    found = [features(word, lexicon) for group in groups for i in group for word in passages[i][1]]
    of_word, bucket = np.repeat(np.arange(len(found)), list(map(len, found))), np.array([f for x in found for f in x])
    inner = np.ones(len(told), bool)
    inner[np.cumsum(lengths) - lengths] = False
    after = np.flatnonzero(inner)
    n = len(languages)
    seen = np.zeros((n, n))
    np.add.at(seen, (told[after - 1], told[after]), 1)
    weights, transitions = np.zeros((BUCKETS, n)), np.zeros((n, n))
    state = [np.zeros_like(x) for x in (weights, weights, transitions, transitions)]
    for step in range(1, steps + 1):
        scores = np.stack([np.bincount(of_word, weights[bucket, k], len(told)) for k in range(n)], axis=1)
        chances, pairs, _ = forward_backward(scores, lengths, transitions)
        chances[np.arange(len(told)), told] -= 1
        slope = np.stack([np.bincount(bucket, chances[of_word, k], BUCKETS) for k in range(n)], axis=1)
        for i, (held, by) in enumerate(((weights, slope + 0.1 * weights), (transitions, pairs - seen + 0.1 * transitions))):
            state[2 * i] = 0.9 * state[2 * i] + 0.1 * by
            state[2 * i + 1] = 0.99 * state[2 * i + 1] + 0.01 * by**2
            held -= 0.1 * state[2 * i] / (1 - 0.9**step) / (np.sqrt(state[2 * i + 1] / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, lexicon, weights, transitions)


def train_language_model(texts: DataFrame) -> LanguageModel | None:
    """A model from ``text`` and ``lang`` of ``texts``; nulls don't count; None if nothing is left to learn from.

    Texts are chosen by their hash, and passages begin at a place that it decides too. Copies of a text count once.
    """
    known = texts.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    distinct = known.select("lang", "hash").distinct()
    sizes = {row.lang: row["count"] for row in distinct.groupBy("lang").count().collect()}  # one row a language
    if not sizes:
        return None
    rare_enough = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, max(1, n // FITTED_TEXTS))]), F.col("lang"))
    chosen = known.where(F.pmod("hash", rare_enough) == 0)
    passage = let(
        words(F.lower("text")),
        lambda w: F.slice(w, F.pmod(F.col("hash"), F.greatest(F.size(w) - PASSAGE_WORDS, F.lit(1))).cast("int") + 1, PASSAGE_WORDS),
    )
    once = chosen.select("lang", "hash", F.array_join(passage, " ").alias("passage")).dropDuplicates(["lang", "hash"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))  # about FITTED_TEXTS rows a language
    rows = once.withColumn("place", place).where(F.col("place") <= 2 * FITTED_TEXTS).orderBy("lang", "hash").collect()
    passages = [(row.lang, held) for row in rows if (held := _WORD.findall(row.passage))]
    return fit(passages) if passages else None


class Labeller:
    """Applies a model; keeps the scores of the words that it has seen."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._number: dict[str, int] = {}
        self._scores = np.zeros((1 << 12, len(model.languages)))

    def _learn(self, new: list[str]) -> None:
        while len(self._number) + len(new) > len(self._scores):
            self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
        for word in new:
            self._scores[len(self._number)] = self._model.weights[features(word, self._model.lexicon)].sum(axis=0)
            self._number[word] = len(self._number)

    def label(self, texts: list[str | None]) -> list[tuple[str, float, list[dict]]]:
        """Language, score and runs of words of one language for each text."""
        split = [_WORD.findall(text.lower()) if text else [] for text in texts]
        split = [held if any(c.isalpha() for word in held for c in word) else [] for held in split]
        if len(self._number) > KEPT_WORDS:
            self._number.clear()
        self._learn(list(set().union(*split).difference(self._number)))
        order = sorted((i for i, held in enumerate(split) if held), key=lambda i: -len(split[i]))
        out: list[tuple[str, float, list[dict]]] = [(UNDETERMINED, 0.0, [])] * len(texts)
        if not order:
            return out
        lengths = np.array([len(split[i]) for i in order])
        rows = np.fromiter((self._number[word] for i in order for word in split[i]), np.int64, lengths.sum())
        chances, _, _ = forward_backward(self._scores[rows], lengths, self._model.transitions)
        names, labels, end = self._model.languages, chances.argmax(axis=1), 0
        for i, n in zip(order, lengths):
            start, end = end, end + n
            shares = chances[start:end].mean(axis=0)
            edges = np.r_[0, np.flatnonzero(np.diff(labels[start:end])) + 1, n].tolist()
            runs = [{"lang": names[labels[start + a]], "start": a, "n": b - a} for a, b in zip(edges, edges[1:])]
            best = int(shares.argmax())
            out[i] = (names[best], min(1.0, float(shares[best])), runs)
        return out


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (mean chance of that language over the words) and ``runs`` of each whole text.

    ``runs`` are the passages of one language, in words made of letters. Null texts, texts without a letter and, without
    a model, all texts are ``und`` with score 0. Repeated rows stay repeated. Other columns are ignored.
    """
    labellers: list[Labeller] = []  # one for each copy of the function below, that is for each task

    def label(batch: pa.RecordBatch) -> dict[str, object]:
        if model and not labellers:
            labellers.append(Labeller(model))
        texts = batch.column("text").to_pylist()
        found = labellers[0].label(texts) if labellers else [(UNDETERMINED, 0.0, [])] * len(texts)
        languages, scores, runs = zip(*found) if found else ((), (), ())
        return {"doc_id": batch.column("doc_id"), "lang_pred": languages, "score": scores, "runs": runs}

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "text", label, _RESULT)


def keep_identified(docs: DataFrame, model: LanguageModel | None, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose language is told with ``min_score`` or more; a null ``lang`` becomes that language.

    Texts without a letter go. Without a model all rows stay. Other columns stay as they are.
    """
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model)
        for batch in small_batches(batches, "text"):
            found = labeller.label(batch.column("text").to_pylist())
            told = [old or name for old, (name, _, _) in zip(batch.column("lang").to_pylist(), found)]
            at = batch.schema.get_field_index("lang")
            batch = batch.set_column(at, batch.schema.field(at), pa.array(told, batch.schema.field(at).type))
            yield batch.filter(pa.array([name != UNDETERMINED and score >= min_score for name, score, _ in found]))

    return map_arrow(docs, keep, docs.schema)
