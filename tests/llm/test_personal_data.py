"""Personal data in made-up texts: all names, numbers and addresses are invented."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import boosting, personal_data
from starmart.llm.personal_data import find_personal_data, passes_luhn, redacted, rule_spans, train_span_model

chance = random.Random(8)


def _card():
    digits = [chance.randint(0, 9) for _ in range(15)]
    return "".join(map(str, digits + [next(d for d in range(10) if passes_luhn([*digits, d]))]))


def _phone():
    return f"+1 ({chance.randint(200, 999)}) 555-{chance.randint(1000, 9999)}"


def _ip():
    return ".".join(str(chance.randint(1, 255)) for _ in range(4))


def _other():
    return chance.choice([f"{chance.randint(10**15, 10**16 - 1)}", f"{chance.randint(1, 99)}.{chance.randint(1, 99)}", "+1 55", "300.1.2.400"])


def test_rules():
    text = "a.b+c@mail.example.org, 10.0.0.255 10.0.0.256 4539578763621486 4539578763621487\n+49 30 1234567 +1 2"
    found, _ = rule_spans(text)
    assert [(kind, text[a:b]) for kind, a, b in found] == [
        ("email", "a.b+c@mail.example.org"), ("ip", "10.0.0.255"), ("phone", "+49 30 1234567"),
    ]
    assert rule_spans("x 4539578763621486 y")[0] == [("card", 2, 18)] and rule_spans("x@y +1 2345678901234567")[0] == []


def test_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(1).integers(0, 10, (2000, 4)).astype(float)
    labels = ((rows[:, 1] > 4) & (rows[:, 3] <= 2)).astype(int)
    trees = boosting.fit(rows[:1500], labels[:1500])
    assert ((boosting.predict(trees, rows[1500:]) > 0.5) == labels[1500:]).all()


@pytest.fixture(scope="module")
def model(spark):
    texts = [f"word {chance.choice([_card, _phone, _ip, _other])()} and {_other()} end" for _ in range(3000)]
    return train_span_model(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_runs_of_numbers_are_taken_apart(spark, model):
    assert set(model.thresholds) == {"ip", "card", "phone"}
    made = [[_card(), _card()], [_phone(), _ip()], [_card(), _card(), _card()]] * 20
    rows = [(i, f"é text {' '.join(parts)} more", 1) for i, parts in enumerate(made)]
    rows += [(100, None, 1), (101, "", 1), (102, "no data", 1), (103, "+1 2 3 and 1234567890123456 1234567890123456", 1)]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, base int"), model).collect()}
    hits = n = 0
    for i, parts in enumerate(made):
        texts = [rows[i][1][s.start : s.end] for s in (*found[i].base, *found[i].added)]
        hits += sum(part in texts for part in parts)
        n += len(parts)
        assert len(texts) <= len(parts)
    assert hits > 0.95 * n
    assert all(found[i].base == found[i].added == [] for i in range(100, 104))


def test_held_out_spans(spark, model):
    texts = [f"x {make()} y" for make in (_card, _phone, _ip, _other) for _ in range(200)]
    rows, labels = zip(*[(personal_data.describe(t, s), label) for t in texts for s, label in personal_data.judged(t)[1] if label is not None])
    right = (boosting.predict(model.trees, np.array(rows, float)) > 0.5) == np.array(labels)
    assert right.mean() > 0.98


def test_spans_are_listed_by_kind(spark):
    text = "+1 (234) 555-6789 or 10.0.0.1, a@b.org, 10.0.0.2"
    df = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), None)
    listed = df.select(F.inline(personal_data.all_spans(F.col("base"), F.col("added")))).collect()
    assert [text[r.start : r.end] for r in listed] == ["a@b.org", "10.0.0.1", "10.0.0.2", "+1 (234) 555-6789"]


def test_redaction(spark):
    text = "é a@b.org or 10.0.0.1!"
    df = find_personal_data(spark.createDataFrame([(1, text), (2, "none"), (3, None)], "doc_id long, text string"), None)
    joined = df.join(spark.createDataFrame([(1, text), (2, "none"), (3, None)], "doc_id long, text string"), "doc_id")
    assert dict(joined.select("doc_id", redacted(F.col("text"), F.col("base"))).collect()) == {1: "é [email] or [ip]!", 2: "none", 3: None}
