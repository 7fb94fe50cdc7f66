"""Periodic runs against a search through all stretches, on made-up texts."""

import random

from starmart.llm.periodic_runs import find_periodic_runs


def _brute(words):
    runs = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if length >= max(6, 4 * q):
                block = words[start : start + length]
                if not any(block[p:] == block[:-p] for p in range(1, q)):
                    runs.append((start, length, q))
            start = end + 1
    runs.sort(key=lambda r: (r[0], r[2]))
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    chance = random.Random(5)
    for i in range(400):
        letters = "ab" if i % 3 else "abcdefgh"
        parts = []
        for _ in range(chance.randint(1, 5)):
            loop = chance.choices(letters, k=chance.choice([1, 1, 2, 3, 5, 9]))
            parts += loop * chance.randint(1, 8) + loop[: chance.randint(0, len(loop))] + chance.choices("uvwxyz", k=chance.randint(0, 3))
        yield parts


def test_runs_agree_with_brute_force(spark):
    held = list(_texts())
    rows = [(i, chr(10 + 22 * (i % 2)).join(words), "x") for i, words in enumerate(held)]
    found = {r.doc_id: r for r in find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()}
    n = 0
    for i, words in enumerate(held):
        runs, left = _brute(words)
        n += len(runs)
        assert ([tuple(r) for r in found[i].runs], found[i].collapsed) == (runs, left), words
    assert n > 300


def test_long_loops_and_odd_texts(spark):
    loop = [str(i) for i in range(9000)]
    texts = ["a " * 200_000, " ".join(loop * 5), None, "", " \t\n", "é é " * 6, "one two one two one two", " ".join(loop)]
    rows = [(i, text) for i, text in enumerate(texts)]
    found = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.runs] for r in found] == [[(0, 200_000, 1)], [(0, 45_000, 9000)], [], [], [], [(0, 6, 1)], [], []]
    assert [r.collapsed for r in found] == ["a", " ".join(loop), "", "", "", "é é", texts[6], texts[7]]
    assert find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
