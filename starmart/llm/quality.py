"""Quality rules with cutoffs that are proven to reject few good documents.

Each rule compares one ratio of a text with a cutoff. Labelled documents decide how strict a cutoff may be: from the
mildest on, a cutoff stands as long as an exact binomial test rejects that the rule loses more than its share of the
good documents of a stratum. The share is the allowed loss divided by the number of rules, and the error level is
divided by rules and strata; the fixed order of the cutoffs needs no further correction. So with probability
``1 - ERROR`` no stratum loses more than ``MAX_LOSS`` of its good documents. A stratum with too few labels to prove
anything keeps all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.columns import let, words
from starmart.sources.storage import new_work_dir, write_relation

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

MAX_LOSS = 0.05
ERROR = 0.05
# A good document lost counts as much as so many bad ones caught.
LOSS_WEIGHT = 10

# The ratio of each rule, and its cutoffs from mild to strict.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("n_symbols / n_words", [1.0, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1]),
    "capitals": ("n_capital_runs / n_words", [0.9, 0.7, 0.5, 0.4, 0.3, 0.2]),
    "repeated_words": ("n_repeat_words / n_words", [0.28, 0.25, 0.2, 0.15, 0.1]),
    "repeated_lines": ("n_dup_lines / n_lines", [0.8, 0.6, 0.5, 0.4, 0.3, 0.2]),
    "long_words": ("word_chars / n_words", [30.0, 20.0, 15.0, 12.0, 10.0]),
}


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in windows of WINDOW_WORDS words that occur at least twice, from the words' hashes."""
    n = WINDOW_WORDS
    starts = F.sequence(F.lit(1), F.size(hashes) - n + 1)
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, n)))

    def covered(places: Column) -> Column:
        """Words under windows at these places, in ascending order: each adds what the next one doesn't cover."""
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(-n).alias("last")),
            lambda held, i: F.struct(
                (held["n"] + F.least(F.lit(n), i - held["last"])).alias("n"), i.alias("last")
            ),
            lambda held: held["n"],
        )

    def repeated(held: Column) -> Column:
        pairs = F.array_sort(F.transform(held, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(
            pairs,
            lambda s: covered(
                F.array_sort(
                    F.transform(
                        F.filter(
                            s,
                            lambda e, k: (F.get(s, k - 1)["h"] == e["h"]) & (k > 0)
                            | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False)),
                        ),
                        lambda e: e["i"],
                    )
                )
            ),
        )

    counted = let(
        windows, lambda held: F.when(F.size(F.array_distinct(held)) < F.size(held), repeated(held)).otherwise(0)
    )
    return F.when(F.size(hashes) > n, counted).otherwise(0)


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use, and ``base_failed``, to ``docs``; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines``
    (equal to an earlier one), ``n_repeat_words`` (in windows of eight words found twice or more in the text) and
    ``n_capital_runs``. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.char_length(x)).alias("word_chars"),
            let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).cast("long").alias("n_repeat_words"),
        ),
    )
    of_lines = let(
        F.transform(lines, lambda x: F.xxhash64(x)),
        lambda h: F.struct(
            F.size(h).cast("long").alias("n_lines"), (F.size(h) - F.size(F.array_distinct(h))).cast("long").alias("n_dup_lines")
        ),
    )
    counted = docs.withColumns({"of_words": of_words, "of_lines": of_lines}).withColumns(
        {name: F.col(f"of_words.{name}") for name in ("n_words", "word_chars", "n_repeat_words")}
        | {name: F.col(f"of_lines.{name}") for name in ("n_lines", "n_dup_lines")}
        | {
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long"),
        }
    )
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return counted.drop("of_words", "of_lines").withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats)


def _at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for a binomial X of ``n`` trials with chance ``p``, summed exactly in logarithms."""
    odds = F.lit(p / (1 - p))
    first = n * F.log(F.lit(1 - p))
    held = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))),
        F.struct(first.alias("term"), first.alias("total")),
        lambda s, i: let(
            F.when(i <= k, s["term"] + F.log((n - i + 1) / i * odds)).otherwise(F.lit(float("-inf"))),
            lambda term: F.struct(
                term.alias("term"),
                (F.greatest(term, s["total"]) + F.log1p(F.exp(-F.abs(term - s["total"])))).alias("total"),
            ),
        ),
    )
    return F.exp(held["total"])


def proven_cutoffs(counts: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """``stratum``, ``rule`` and ``cutoff`` of the rules that may be applied.

    ``counts``: from :func:`text_counts`. ``labels``: ``doc_id`` and ``quality`` (1 good, 0 bad); null labels, and
    documents labelled both ways, don't count.
    """
    agreed = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
    known = counts.where(~F.col("base_failed")).join(
        agreed.where("quality = other").select("doc_id", "quality"), "doc_id"
    )
    tests = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(i).alias("step"), F.lit(cutoff).alias("cutoff"), (F.expr(ratio) > cutoff).alias("hit"))
        for name, (ratio, cutoffs) in RULES.items()
        for i, cutoff in enumerate(cutoffs)
    ])
    good, bad = F.col("quality") == 1, F.col("quality") == 0
    tried = (
        known.select(F.col(stratum).alias("stratum"), "quality", F.explode(tests).alias("t"))
        .groupBy("stratum", "t.rule", "t.step", "t.cutoff")
        .agg(
            F.count_if(good).alias("n_good"),
            F.count_if(good & F.col("t.hit")).alias("lost"),
            F.count_if(bad & F.col("t.hit")).alias("caught"),
        )
    )
    share = MAX_LOSS / len(RULES)
    strata = Window.partitionBy("rule", "step")
    in_order = Window.partitionBy("stratum", "rule").orderBy("step")
    level = F.lit(ERROR / len(RULES)) / F.count(F.lit(1)).over(strata)
    tested = tried.withColumn("level", level).withColumn(
        "proven",
        F.when(F.col("lost") < share * F.col("n_good"), _at_most(F.col("lost"), F.col("n_good"), share) <= F.col("level"))
        .otherwise(False),
    )
    standing = tested.withColumn("stands", F.every("proven").over(in_order)).where("stands")
    worth = F.col("caught") - LOSS_WEIGHT * F.col("lost")
    best = standing.withColumn("worth", worth).where("worth > 0").groupBy("stratum", "rule")
    return best.agg(F.max_by("cutoff", F.struct("worth", -F.col("step"))).alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Each row's counts, ``base_failed``, ``failed_rules`` (names) and ``kept``, with its ``doc_id``, ``text_hash`` and
    ``stratum``.

    Null, empty and very short texts fail the base rules. Rows may repeat; each is judged. Without labels only the
    base rules apply. Null is a stratum like others. The counts are stored once in the session's shared folder.
    """
    spark = docs.sparkSession
    numbered = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(stratum).alias("stratum"), "text")
    counts = write_relation(text_counts(numbered).drop("text"), f"{new_work_dir(spark, 'quality')}/counts")
    cutoffs = proven_cutoffs(counts, labels, "stratum").groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    judged = counts.alias("c").join(cutoffs.alias("k"), F.col("c.stratum").eqNullSafe(F.col("k.stratum")), "left")
    failed = F.array_compact(F.array(*[
        F.when(F.expr(ratio) > F.col("k.cutoffs")[name], F.lit(name)) for name, (ratio, _) in RULES.items()
    ]))
    return (
        judged.select("c.*", F.when(F.col("n_words") > 0, failed).otherwise(F.array().cast("array<string>")).alias("failed_rules"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    good = judge_quality(docs, labels, stratum).where("kept").select(F.col("doc_id").alias("good_id"), F.col("text_hash").alias("good_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("good_id")) & (F.xxhash64("text") == F.col("good_hash"))
    return docs.join(good, same, "left_semi")
