"""Severity of toxic language by cumulative-link ordinal regression.

All grades share one set of word weights and differ in their thresholds alone: P(grade <= k) is the logistic function
of threshold k less the text's weighted words. Labels say only whether a text is toxic, so its grade is learnt from how
many words it has that stand out in toxic texts, cut at the thirds of all toxic ones: 0 none, 1 mild, 2 strong, 3 severe.

The features are whole words and the first letters of words, so that inflected forms count too.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import map_batches
from starmart.sources.storage import new_work_dir, write_relation

GRADES = 4
FEATURES = 2_000
PREFIXES = (4, 5, 6)
KEPT_WORDS = 500_000
MIN_TOXIC_TEXTS = 5
# Words are chosen from, and weights fitted to, so many labelled texts at most.
FITTED_TEXTS = 20_000
_WORD = re.compile(r"[^\W\d_]+")
_SCORES = "doc_id long, grade int, expected_severity double, toxic_probability double, toxic boolean"


def standing_out(texts: DataFrame, most: int = FEATURES) -> list[str]:
    """The features most typical of toxic texts, by the z-score of their shares; ``texts``: ``toxic`` and ``features``."""
    totals = texts.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return []
    found = texts.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b")
    )
    share = (F.col("a") + F.col("b")) / (totals.toxic + totals.clean)
    spread = F.sqrt(share * (1 - share) * (1 / totals.toxic + 1 / totals.clean)) + 1e-9
    z = (F.col("a") / totals.toxic - F.col("b") / totals.clean) / spread
    best = found.where(F.col("a") >= MIN_TOXIC_TEXTS).withColumn("z", z).where("z > 4")
    return [row.feature for row in best.orderBy(F.desc("z"), "feature").limit(most).collect()]


def fit(rows: list[tuple[int, dict[int, int]]], n_words: int, steps: int = 400, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and ascending thresholds for ``(grade, {word number: count})`` rows, by gradient descent (Adam)."""
    grades = np.array([grade for grade, _ in rows])
    of_row = np.repeat(np.arange(len(rows)), [len(counts) for _, counts in rows])
    of_word = np.array([i for _, counts in rows for i in counts], int)
    values = np.log1p(np.array([n for _, counts in rows for n in counts.values()], float))
    # The first threshold and the logarithms of the gaps to the next ones keep them in order.
    held = np.concatenate([np.zeros(n_words), [1.0], np.zeros(GRADES - 2)])
    first, second = np.zeros_like(held), np.zeros_like(held)
    for step in range(1, steps + 1):
        weights, gaps = held[:n_words], np.exp(held[n_words + 1 :])
        thresholds = np.concatenate([[-np.inf], held[n_words] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        scores = np.bincount(of_row, values * weights[of_word], len(rows))
        above, below = _logistic(thresholds[grades + 1] - scores), _logistic(thresholds[grades] - scores)
        chance = np.maximum(above - below, 1e-12)
        up, down = above * (1 - above) / chance, below * (1 - below) / chance
        by_threshold = np.bincount(grades, -up, GRADES)[:-1] + np.bincount(grades, down, GRADES)[1:]
        tail = np.cumsum(by_threshold[::-1])[::-1]
        by_word = np.bincount(of_word, (up - down)[of_row] * values, n_words)
        slope = np.concatenate([by_word, [tail[0]], tail[1:] * gaps]) / len(rows)
        slope[:n_words] += penalty * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        held = held - 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return held[:n_words], held[n_words] + np.concatenate([[0], np.cumsum(np.exp(held[n_words + 1 :]))])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def text_features(text: Column) -> Column:
    """The distinct words of a text, in lower case, and their first letters, marked with a star."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)")))
    heads = [F.transform(F.filter(words, lambda w, n=n: F.char_length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in PREFIXES]
    return F.array_distinct(F.concat(words, *heads))


class FeatureCounter(dict):
    """Counts known features in texts; keeps the features of each word that it has seen."""

    def __init__(self, features: list[str]):
        self._number = {feature: i for i, feature in enumerate(features)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > KEPT_WORDS:
            self.clear()
        names = [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)]
        self[word] = found = tuple(self._number[name] for name in names if name in self._number)
        return found

    def count(self, text: str | None) -> tuple[int, Counter]:
        """How many words have a known feature, and how often each feature occurs."""
        hits = [x for x in map(self.__getitem__, _WORD.findall(text.lower())) if x] if text else []
        return len(hits), Counter(i for x in hits for i in x)


def grade_toxicity(
    docs: DataFrame, labels: DataFrame, fitted_texts: int = FITTED_TEXTS, most_features: int = FEATURES
) -> DataFrame:
    """``doc_id``, ``grade`` (most likely), ``expected_severity`` (0 to 3), ``toxic_probability`` and ``toxic`` of each row.

    The model learns from ``fitted_texts`` labelled texts at most, picked by a hash of their ids, and keeps the
    ``most_features`` words that stand out most in the toxic ones; every text is graded.
    ``labels``: ``doc_id`` and ``toxic`` (0 or 1); null labels don't count. Null and empty texts have no words and so the
    least severity. Without labels of both kinds every text has severity 0. Repeated rows stay repeated. Other columns
    are ignored.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    sample = docs.select("doc_id").distinct().join(known, "doc_id").orderBy(F.xxhash64("doc_id")).limit(fitted_texts)
    sample = write_relation(sample, f"{new_work_dir(docs.sparkSession, 'toxicity')}/sample")
    # The sample has a bounded number of ids, so they go to the texts and no text moves.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features = standing_out(labelled.select("toxic", text_features(F.col("text")).alias("features")), most_features)
    weights, thresholds = np.zeros(len(features)), np.full(GRADES - 1, np.inf)
    if features:
        counter = FeatureCounter(features)

        def count(batch: pa.RecordBatch) -> dict[str, object]:
            found = [counter.count(text) for text in batch.column("text").to_pylist()]
            counts = [[{"feature": i, "times": c[i]} for i in sorted(c)] for _, c in found]
            return {"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"), "n": [n for n, _ in found], "counts": counts}

        chosen = labelled.withColumn("doc_id", F.col("doc_id").cast("long"))
        counted = map_batches(chosen, "text", count, "doc_id long, toxic boolean, n int, counts array<struct<feature: int, times: int>>")
        # One text of each id, so that no more rows than the sample's come here.
        rows = [r.row for r in counted.groupBy("doc_id").agg(F.min(F.struct("toxic", "n", "counts")).alias("row")).orderBy("doc_id").collect()]
        sizes = [row.n for row in rows if row.toxic]
        cuts = np.quantile(sizes, [1 / 3, 2 / 3]) if sizes else [0, 0]
        grades = [1 + int(np.searchsorted(cuts, row.n)) if row.toxic else 0 for row in rows]
        weights, thresholds = fit([(grade, dict(row.counts)) for grade, row in zip(grades, rows)], len(features))
    counters: list[FeatureCounter] = []  # one for each copy of the function below, that is for each task

    def score(batch: pa.RecordBatch) -> dict[str, object]:
        if not counters:
            counters.append(FeatureCounter(features))
        found = [counters[0].count(text)[1] for text in batch.column("text").to_pylist()]
        scores = [sum(weights[i] * np.log1p(n) for i, n in counts.items()) for counts in found]
        at_most = _logistic(thresholds[None, :] - np.array(scores, float)[:, None])
        chances = np.diff(np.hstack([np.zeros((len(scores), 1)), at_most, np.ones((len(scores), 1))]), axis=1)
        return {
            "doc_id": batch.column("doc_id"),
            "grade": chances.argmax(1),
            "expected_severity": chances @ np.arange(GRADES),
            "toxic_probability": 1 - at_most[:, 0],
            "toxic": at_most[:, 0] < 0.5,
        }

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "text", score, _SCORES)
