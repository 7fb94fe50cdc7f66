"""Words that repeat periodically, as in looping generated text: where they are, and the text without the repeats.

A run is a stretch whose words equal those ``period`` places before, at least four periods and six words long. Each of
its words therefore occurs four times in it. So words that occur less often in a segment of text can't be in a run
there, and split it; their neighbours may now be too rare in the smaller segments, which split again until nothing
changes. Ordinary text falls apart within a few rounds. What is left is scanned lag by lag.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import map_batches

MIN_PERIODS = 4
MIN_WORDS = 6

Run = tuple[int, int, int]  # start, length, period


def surviving_segments(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """Segments (start, end) that may hold runs, of many texts at once: word and text numbers of each place."""
    places, segments = np.arange(len(words)), texts.astype(np.int64)
    span = int(words.max(initial=0)) + 1
    while len(places):
        _, word, n = np.unique(segments * span + words[places], return_inverse=True, return_counts=True)
        frequent = n[word] >= MIN_PERIODS
        if frequent.all():
            break
        places, segments = places[frequent], segments[frequent]
        splits = np.empty(len(places), bool)
        splits[:1] = True
        splits[1:] = (np.diff(places) > 1) | (np.diff(segments) != 0)
        segments = np.cumsum(splits) - 1
        long = np.bincount(segments)[segments] >= MIN_WORDS if len(places) else np.empty(0, bool)
        places, segments = places[long], segments[long]
    starts = np.flatnonzero(np.diff(segments, prepend=-1))
    ends = np.append(starts[1:], len(places))
    return [(int(places[a]), int(places[b - 1]) + 1) for a, b in zip(starts, ends)] if len(places) else []


def _hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of all beginnings, and the powers that shift them; they wrap at 64 bits."""
    with np.errstate(over="ignore"):
        powers = np.full(len(words) + 1, 0x9E3779B97F4A7C15, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers[:-1], dtype=np.uint64)]), powers


def runs_of(words: np.ndarray) -> list[Run]:
    """All runs of a segment, by start and period.

    A run of period q has so many places in a row that equal the one q further on that one of the blocks below is
    among them whole. Hashes find such blocks; equal places are then followed word by word to both ends. Blocks inside a
    run whose period divides q are of that run.
    """
    n, found = len(words), []
    sums, powers = _hashes(words)
    for lag in range(1, n // MIN_PERIODS + 1):
        needed = max(MIN_WORDS, MIN_PERIODS * lag) - lag
        size = (needed + 1) // 2
        starts = np.arange(0, n - lag - size + 1, size)
        with np.errstate(over="ignore"):
            here, there = sums[starts + size] - sums[starts], sums[starts + lag + size] - sums[starts + lag]
            starts = starts[here * powers[lag] == there]
        for begin, length, period in found if len(starts) else ():
            if lag % period == 0:
                starts = starts[(starts < begin) | (starts + lag + size > begin + length)]
        done = 0
        for at in starts.tolist():
            if at < done:
                continue
            first, end = _stretch(words, lag, at)
            done = end
            if end - first >= needed:
                found.append((first, end - first + lag, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretch(words: np.ndarray, lag: int, at: int) -> tuple[int, int]:
    """The places around ``at`` that equal the one ``lag`` further on; looks twice as far each time."""
    first = end = at
    step = 64
    while end < len(words) - lag:
        differs = np.flatnonzero(words[end : end + step][: len(words) - lag - end] != words[end + lag : end + lag + step])
        if len(differs):
            end += int(differs[0])
            break
        end, step = min(end + step, len(words) - lag), 2 * step
    step = 64
    while first > 0:
        low = max(0, first - step)
        differs = np.flatnonzero(words[low:first] != words[low + lag : first + lag])
        if len(differs):
            first = low + int(differs[-1]) + 1
            break
        first, step = low, 2 * step
    return first, end


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words, by start and period) and ``collapsed``.

    Words are what lies between ASCII white space. ``collapsed`` has one space between the words that are left when
    every run keeps its first period only. A null or empty text has no runs and an empty ``collapsed``. Rows may
    repeat; other columns are ignored.
    """

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
        lengths = np.array([len(words) for words in texts], np.int64)
        begins = np.cumsum(lengths) - lengths
        words, _ = pd.factorize(np.array([word for text in texts for word in text], object))
        runs: list[list[Run]] = [[] for _ in texts]
        for start, end in surviving_segments(words, np.repeat(np.arange(len(texts)), lengths)):
            i = int(np.searchsorted(begins, start, "right")) - 1
            runs[i] += [(start - int(begins[i]) + at, length, period) for at, length, period in runs_of(words[start:end])]
        return {
            "doc_id": batch.column("doc_id"),
            "runs": [[dict(zip(("start", "length", "period"), r)) for r in held] for held in runs],
            "collapsed": [_collapse(text, held) for text, held in zip(texts, runs)],
        }

    told = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(told, "text", run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _collapse(words: list[bytes], runs: list[Run]) -> str:
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()
