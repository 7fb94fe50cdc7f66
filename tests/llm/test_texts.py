"""Text operators on small made-up rows, odd ones included."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starmart.llm import fingerprints, languages, near_dedup, quality, toxicity
from starmart.sources import storage

SCHEMA = "doc_id long, text string, lang string"


def _sentence(seed, n, letters="abcdefghij"):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=5)) for _ in range(n))


def _frame(spark, texts, lang="en"):
    return spark.createDataFrame([(i, text, lang) for i, text in enumerate(texts)], SCHEMA)


def test_near_duplicates_share_a_group(spark):
    base = _sentence(3, 200)
    texts = [base, base + " more", base, _sentence(4, 200), None, "", "one two", "one two"]
    found = {r.doc_id: (r.group_id, r.group_size) for r in near_dedup.near_duplicate_groups(_frame(spark, texts)).collect()}
    assert found == {0: (0, 3), 1: (0, 3), 2: (0, 3), 3: (3, 1), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (6, 2)}
    assert sorted(r.doc_id for r in near_dedup.keep_one_of_each_group(_frame(spark, texts)).collect()) == [0, 3, 4, 5, 6]


def test_different_texts_without_an_own_id_stay(spark):
    a, b, c, d = (_sentence(i, 60) for i in range(70, 74))
    rows = [(None, a), (None, b), (None, b), (None, f"{a} more"), (7, c), (7, d), (7, d), (8, f"{c} more"), (None, None), (None, "")]
    kept = near_dedup.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 6 and {(7, c), (7, d), (None, b), (None, None), (None, "")} < {(r.doc_id, r.text) for r in kept}


def test_pairs_in_a_family_of_similar_texts_are_found(spark):
    # Made-up texts: all share a template that makes them 0.77 alike, and each two neighbours share a bit more.
    template = _sentence(5, 350)
    texts = [f"{template} {_sentence(1000 + i // 2, 14)} {_sentence(5000 + i, 36)}" for i in range(600)]
    assert near_dedup.similarity(texts[0], texts[1]) > 0.8 > near_dedup.similarity(texts[1], texts[2])
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicate_groups(_frame(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(600)}


def test_signatures_estimate_weighted_similarity():
    np = near_dedup.np
    shingles, weights = np.arange(1, 301), np.ones(300, int)
    heavier = weights + 3 * (np.arange(300) < 100)
    signatures = near_dedup.bag_signatures(
        np.repeat([0, 1], 300), np.tile(shingles, 2), np.concatenate([weights, heavier]), 2, 4000
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(300 / 600, abs=0.04)


def test_rules_keep_good_texts_and_drop_proven_junk(spark):
    good = [_sentence(i, 40) for i in range(1200)]
    junk = [_sentence(i, 40).replace(" ", " ### ") for i in range(200)]
    docs = _frame(spark, [*good, *junk, None, "", "too short"])
    labels = spark.createDataFrame([(i, int(i < 1200)) for i in range(1400)] + [(0, 1)], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in quality.judge_quality(docs, labels).collect()}
    assert [found[i] for i in range(1403)] == [True] * 1200 + [False] * 203
    unlabelled = quality.judge_quality(docs, labels.limit(0)).where("kept").count()
    assert unlabelled == 1400


def test_exact_binomial_sum(spark):
    from math import comb

    row = spark.range(1).select(quality._at_most(F.lit(3), F.lit(200), 0.05).alias("p"), quality._at_most(F.lit(0), F.lit(200), 0.05).alias("q")).first()
    assert row.p == pytest.approx(sum(comb(200, i) * 0.05**i * 0.95 ** (200 - i) for i in range(4)))
    assert row.q == pytest.approx(0.95**200)


def test_languages_of_switched_text(spark):
    docs = [(i, _sentence(i, 50, "abcde"), "aa") for i in range(60)] + [(i, _sentence(i, 50, "vwxyz"), "zz") for i in range(60, 120)]
    model = languages.train_language_model(spark.createDataFrame(docs, SCHEMA))
    mixed = f"{_sentence(900, 30, 'abcde')} {_sentence(901, 10, 'vwxyz')}"
    found = languages.identify_languages(_frame(spark, [mixed, None, "", "12 ² !", _sentence(902, 9, "vwxyz")]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "und", "und", "und", "zz"]
    assert [(run.lang, run.start, run.n) for run in found[0].runs] == [("aa", 0, 30), ("zz", 30, 10)]
    assert languages.train_language_model(spark.createDataFrame([], SCHEMA)) is None


def test_copies_of_a_text_are_learnt_once(spark, monkeypatch):
    docs = [(i, _sentence(0 if i < 900 else i, 30), "aa") for i in range(1000)]
    monkeypatch.setattr(languages, "fit", lambda passages: passages)
    assert len(languages.train_language_model(spark.createDataFrame(docs, SCHEMA))) == 101


def test_all_letters_of_a_long_run_count():
    near_end = languages.features("ab" * 30 + "qz" + "ab" * 5, {})
    assert languages.crc32(b"qz") % languages.BUCKETS in near_end


def test_toxic_words_raise_the_severity(spark):
    # Made-up insults mark the toxic texts.
    texts = [_sentence(i, 40) + (" wretchling" * (1 + i % 5) if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.grade_toxicity(_frame(spark, [*texts, None, ""]), labels).collect()}
    assert [i for i in range(402) if found[i].toxic] == list(range(0, 400, 4))
    assert found[304].expected_severity > found[300].expected_severity > found[301].expected_severity
    assert not toxicity.grade_toxicity(_frame(spark, texts), labels.limit(0)).where("toxic").count()


def test_fingerprints_recover_the_differences(spark):
    lines = [f"line {i}" for i in range(400)]
    rows = [
        (0, "\n".join(lines), "\n".join(lines[:300]), 1),
        (1, "\n".join(lines[:100]), "\n".join(lines[:100]), 2),
        (2, None, "", 0),
    ]
    texts = spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_id long")
    found = fingerprints.compare_versions(texts).orderBy("doc_id").collect()
    assert [(r.near_edited, r.near_next) for r in found] == [(0.75, 0.25), (1.0, 0.0), (1.0, 0.0)]
    assert [r.fingerprint == r.edited_fingerprint for r in found] == [False, True, True]


def test_short_edited_texts_stay_alike(spark):
    text = _sentence(80, 50)
    rows = [(0, text, text[:225] + _sentence(81, 12), 1), (1, _sentence(82, 50), "", 0)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_id long")
    found = fingerprints.compare_versions(texts).orderBy("doc_id").first()
    assert found.near_edited > 0.4 and found.near_next == 0


def test_fingerprints_store_little_more_than_their_digests(spark):
    """Pairs that differ in nearly everything are settled where they stand, without stored tables and attempts."""
    texts = spark.range(300).select(
        F.col("id").alias("doc_id"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.md5(F.concat_ws("-", "id", i))), "\n").alias("text"),
        F.lit("").alias("edited_text"), ((F.col("id") + 1) % 300).alias("next_id"),
    )
    folders = set(Path(urlparse(storage.shared_root(spark)).path).iterdir())
    found = fingerprints.compare_versions(texts)
    assert found.where("near_edited = 0 and near_next = 0").count() == 300
    made = set(Path(urlparse(storage.shared_root(spark)).path).iterdir()) - folders
    assert [sorted(x.name for x in folder.iterdir()) for folder in made] == [["digests"]]
