"""Personal data in texts: e-mail and network addresses, payment card and phone numbers.

Fixed rules find what stands alone. They read on as far as a pattern goes, so two card numbers in a row, or a phone
number before a version number, make one long match that no rule accepts. Generators therefore propose every series of
digit groups, also overlapping ones, and boosted trees judge them by format and context. What the rules decided is what
the trees learn from: accepted spans, and others that overlap them or were rejected whole. A threshold for each kind,
set on labelled spans that the trees haven't seen, selects the spans to add.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import boosting
from starmart.llm.arrow import map_batches, map_rows, small_batches

Span = tuple[str, int, int]  # kind, start and end in code points, end exclusive


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(_digits(text)) <= 15


# Kinds in the order in which spans are listed: pattern, and the check that a match must pass.
RULES = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), lambda text: True),
    "ip": (re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = list(RULES)

NUMBERS = re.compile(r"[0-9][ ().0-9-]*[0-9]")
GROUP = re.compile(r"[0-9]+")
MAX_GROUPS, MAX_DIGITS = 8, 19


def rule_spans(text: str) -> tuple[list[Span], set[Span]]:
    """The spans that the rules accept, in listed order, and those that they match and reject."""
    found, rejected = [], set()
    for kind, (pattern, check) in RULES.items():
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        for match in pattern.finditer(text):
            span = kind, *match.span()
            found.append(span) if check(match.group()) else rejected.add(span)
    return found, rejected


def candidates(text: str) -> Iterator[Span]:
    """Every series of digit groups that looks like a card, phone or network address from afar."""
    for numbers in NUMBERS.finditer(text):
        groups = [m.span() for m in GROUP.finditer(text, *numbers.span())]
        for i, (start, _) in enumerate(groups):
            n, plus = 0, start > 0 and text[start - 1] == "+"
            gaps = []
            for j in range(i, min(i + MAX_GROUPS, len(groups))):
                n += groups[j][1] - groups[j][0]
                gaps += [text[groups[j - 1][1] : groups[j][0]]] if j > i else []
                if n > MAX_DIGITS:
                    break
                if gaps == [".", ".", "."]:
                    yield "ip", start, groups[j][1]
                if n >= 12 and all(gap in " -" for gap in gaps):
                    yield "card", start, groups[j][1]
                if plus and n >= 7:
                    yield "phone", start - 1, groups[j][1]


CUES = re.compile(r"(tel|phone|call|mobile|fax)|(card|visa|credit|pay)|(ip|host|server|address)", re.IGNORECASE)


def describe(text: str, span: Span) -> list[float]:
    """Numbers about a candidate's format, then about what stands around it."""
    kind, start, end = span
    held = text[start:end]
    digits, groups = _digits(held), GROUP.findall(held)
    before, after = text[max(0, start - 24) : start], text[end : end + 24]
    cue = CUES.search(before)
    return [
        KINDS.index(kind), len(digits), len(groups), len(groups[0]), len(groups[-1]), max(map(len, groups)),
        passes_luhn(digits), max(int(g[:6]) for g in groups), held.count("."), held.count("-"), held.count(" "), held.count("("),
        before[-1:].isalnum(), after[:1].isalnum(), before.rstrip()[-1:].isdigit(), after.lstrip(" ().-")[:1].isdigit(),
        sum(c.isdigit() for c in before + after), cue.lastindex if cue else 0,
    ]


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)


def judged(text: str) -> tuple[list[Span], list[tuple[Span, int | None]]]:
    """The rules' spans, and each candidate with what the rules say of it: 1 right, 0 wrong, None nothing."""
    found, rejected = rule_spans(text)
    if not any("0" <= c <= "9" for c in text):
        return found, []
    proposed = []
    for span in candidates(text):
        near = [other for other in found if other[1] < span[2] and span[1] < other[2]]
        proposed.append((span, 1 if span in near else 0 if near or span in rejected else None))
    return found, proposed


@dataclass
class SpanModel:
    trees: list[boosting.Tree]
    thresholds: dict[str, float]


SAMPLE_DOCUMENTS = 50_000
SAMPLE_SPANS = 40_000
PRECISION = 0.99
MIN_HELD_OUT = 20


def train_span_model(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, sample_spans: int = SAMPLE_SPANS) -> SpanModel | None:
    """Fit the trees to candidates of about ``sample_documents`` texts, ``sample_spans`` at most.

    Every third labelled candidate is held out. A kind's threshold is the least score from which on PRECISION of the
    held-out candidates are right; a kind with fewer than MIN_HELD_OUT right ones gets none. None without any.
    """
    texts = docs.select("text").where(F.col("text").rlike("[0-9]"))
    share = min(1.0, sample_documents / max(1, docs.count()))

    def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for batch in batches:
            for part in small_batches(iter([batch]), "text"):
                yield [
                    {"features": [float(x) for x in describe(text, span)], "label": label}
                    for text in part.column("text").to_pylist()
                    for span, label in judged(text)[1]
                    if label is not None
                ]

    described = map_rows(texts.sample(share, seed=1), describe_all, "features array<double>, label int")
    sample = described.orderBy(F.rand(1)).limit(sample_spans).collect()  # sample_spans rows at most
    if not sample:
        return None
    rows, labels = np.array([r.features for r in sample]), np.array([r.label for r in sample])
    order = np.lexsort(rows.T)  # the same split whatever order the rows came in
    rows, labels = rows[order], labels[order]
    unseen = np.arange(len(rows)) % 3 == 0
    trees = boosting.fit(rows[~unseen], labels[~unseen])
    scores, thresholds = boosting.predict(trees, rows[unseen]), {}
    for i, kind in enumerate(KINDS):
        of_kind = rows[unseen][:, 0] == i
        right = labels[unseen][of_kind]
        if right.sum() >= MIN_HELD_OUT:
            best = np.argsort(-scores[of_kind], kind="stable")
            precise = np.cumsum(right[best]) / np.arange(1, len(best) + 1) >= PRECISION
            if precise.any():
                thresholds[kind] = max(0.5, float(scores[of_kind][best][np.flatnonzero(precise)[-1]]))
    return SpanModel(trees, thresholds) if thresholds else None


SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``doc_id``, ``base`` (spans that the rules accept) and ``added`` (those that only the model finds).

    Spans count code points, ``end`` exclusive, and are ordered by kind as listed in RULES, then start. Added spans
    overlap no other. The rules' spans have a score of 1. Null and empty texts have none; without a model nothing is
    added. Rows may repeat; other columns are ignored.
    """

    def find(batch: pa.RecordBatch) -> dict[str, object]:
        base, unsure = [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            found, proposed = judged(text) if text else ([], [])
            base.append(found)
            if model:
                unsure += [(i, span, describe(text, span)) for span, label in proposed if label is None]
        added: list[list[tuple[Span, float]]] = [[] for _ in base]
        if unsure:
            scores = boosting.predict(model.trees, np.array([features for *_, features in unsure], float))
            for place in np.argsort(-scores, kind="stable"):
                i, span, _ = unsure[place]
                if scores[place] >= model.thresholds.get(span[0], 2) and not _overlaps(span, [s for s, _ in added[i]]):
                    added[i].append((span, float(scores[place])))
        return {
            "doc_id": batch.column("doc_id"),
            "base": [[_row(span, 1.0) for span in found] for found in base],
            "added": [[_row(*s) for s in sorted(held, key=lambda s: (KINDS.index(s[0][0]), s[0][1]))] for held in added],
        }

    may_hold = F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text")
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), may_hold), "text", find, f"doc_id long, base {SPANS}, added {SPANS}")


def _row(span: Span, score: float) -> dict:
    return {"kind": span[0], "start": span[1], "end": span[2], "score": score}


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def all_spans(base: Column, added: Column) -> Column:
    """Both lists as one, ordered by kind as listed in RULES, then start."""
    both = F.concat(base, added)
    return F.flatten(F.array(*[F.array_sort(of_kind(both, kind)) for kind in KINDS]))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span's kind in brackets in its place; of overlapping spans the earlier one says it."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    done = F.aggregate(
        in_order,
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda held, s: F.when(
            s["start"] >= held["at"],
            F.struct(
                F.concat(held["text"], F.substring(text, (held["at"] + 1).cast("int"), (s["start"] - held["at"]).cast("int")),
                         F.lit("["), s["kind"], F.lit("]")).alias("text"),
                s["end"].alias("at"),
            ),
        ).otherwise(F.struct(held["text"].alias("text"), F.greatest(held["at"], s["end"]).alias("at"))),
        lambda held: F.concat(held["text"], F.substring(text, (held["at"] + 1).cast("int"), F.char_length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)
