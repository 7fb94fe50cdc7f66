"""Near-duplicate documents by weighted MinHash (BagMinHash) over bags of five-word shingles.

A shingle that occurs w times has weight w. The axis of weights is cut into ranges from 0 to 1, 2, 4, 8 and so on, and
over each range of each shingle runs a Poisson process whose points have a time, a weight and a component of the
signature, all drawn from a random stream that shingle and range decide. A component keeps the earliest point below
the weight of any shingle, so two texts agree in it with the chance of their weighted Jaccard similarity. A process
ends when its points come later than all components' best so far: most shingles draw one or two.

Signatures are cut into bands. Texts that share a band are compared whole, each with leaders that the band's members
elect by different orders, so the comparisons grow with the members and not with their pairs. Links join texts to
groups; then members that share a band with a leader of another group are compared across groups too.

Where a band still holds several groups, two members that don't lead may be similar. An exact join finds them: with the
shingles of each text sorted from rare to common, similar texts share one near the start, and the more alike they must
be, the nearer. What a whole family of texts has in common stands further back, so it makes no pairs.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrow import map_batches
from starmart.llm.columns import words
from starmart.llm.components import connected_components
from starmart.sources.storage import new_work_dir, write_relation

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 26
BAND_ROWS = 5
COMPONENTS = BANDS * BAND_ROWS
LEADERS = 2
FIRST_COMPARED = 3
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finalizer of splitmix64)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _stream(state: np.ndarray, salt: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return _mixed(state + np.uint64(salt) * np.uint64(0x9E3779B97F4A7C15))


def bag_signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int, size: int = COMPONENTS) -> np.ndarray:
    """A row of ``size`` times for each document; ``doc``, ``shingle`` and ``weight`` are parallel arrays.

    Documents without shingles have infinity throughout.
    """
    best = np.full((n_docs, size), np.inf)
    reach = np.full(n_docs, np.inf)
    doc, shingle = doc.astype(np.int64), shingle.astype(np.uint64)
    processes = [(doc, _stream(shingle, 1), np.zeros(len(doc)), np.ones(len(doc)), weight)]
    low = 1
    while (more := weight > low).any():  # the range from low to 2 * low
        n = int(more.sum())
        processes.append((doc[more], _stream(shingle[more], low + 1), np.full(n, float(low)), np.full(n, float(low)), weight[more]))
        low *= 2
    doc, stream, low, width, weight = (np.concatenate(parts) for parts in zip(*processes))
    time, step = np.zeros(len(doc)), 0
    while len(doc):
        step += 1
        draw = _stream(stream, 2 * step)
        time = time - np.log(((draw >> np.uint64(11)) + 0.5) / 2.0**53) / (size * width)
        early = time < reach[doc]
        doc, stream, low, width, weight, time = (x[early] for x in (doc, stream, low, width, weight, time))
        draw = _stream(stream, 2 * step + 1)
        component = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
        below = low + (draw >> np.uint64(32)) / 2.0**32 * width < weight
        np.minimum.at(best.reshape(-1), doc[below] * size + component[below].astype(np.int64), time[below])
        active = np.flatnonzero(np.bincount(doc, minlength=n_docs))
        reach[active] = best[active].max(axis=1)
    return best


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit number for each band of each signature."""
    bits = signatures.view(np.uint64).reshape(len(signatures), BANDS, BAND_ROWS)
    out = np.zeros(bits.shape[:2], np.uint64)
    for i in range(BAND_ROWS):
        out = _mixed(out ^ _stream(bits[:, :, i], i + 1))
    return out.view(np.int64)


def shingle_hashes(word: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of each run of SHINGLE_WORDS words; shorter texts have one run of all their words.

    ``word``: hashes of all words, text after text; ``sizes``: how many each text has.
    """
    doc = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    place = np.arange(len(word)) - np.repeat(ends - sizes, sizes)
    begins = np.flatnonzero((place == 0) | (place + SHINGLE_WORDS <= np.repeat(sizes, sizes)))
    doc, padded = doc[begins], np.r_[word, np.zeros(SHINGLE_WORDS, np.uint64)]
    held = np.zeros(len(begins), np.uint64)
    for i in range(SHINGLE_WORDS):
        held = _mixed(held ^ np.where(begins + i < ends[doc], padded[begins + i], np.uint64(i)))
    return doc, held


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``bag`` (a digest of the shingles with their counts) and ``bands`` of each text with a word."""

    def sign(batch: pa.RecordBatch) -> dict[str, object]:
        held = batch.column("words")
        sizes = np.diff(held.offsets.to_numpy())
        doc, shingle = shingle_hashes(held.flatten().to_numpy(zero_copy_only=False).view(np.uint64), sizes)
        order = np.lexsort((shingle, doc))
        doc, shingle = doc[order], shingle[order]
        first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])])
        weight = np.diff(np.r_[first, len(doc)])
        doc, shingle = doc[first], shingle[first]
        starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        bags = np.add.reduceat(_stream(shingle ^ _mixed(weight.astype(np.uint64)), 7), starts)
        bands = band_hashes(bag_signatures(doc, shingle, weight, len(sizes)))
        rows = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1)))
        return {"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "bag": bags.view(np.int64), "bands": rows}

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    return map_batches(given.where("size(words) > 0"), "words", sign, "doc_id long, text_hash long, bag long, bands array<long>")


def candidates(bags: DataFrame) -> DataFrame:
    """``member``, ``leader``, in how many bands they met and the ``most`` members of one, for ``bags`` (``bag``, ``bands``)."""
    members = bags.select("bag", F.posexplode("bands").alias("band", "hash"))
    salts = [F.xxhash64("band", F.lit(i)) for i in range(LEADERS)]
    elected = members.groupBy("band", "hash").agg(
        F.count(F.lit(1)).alias("n"), *[F.min(F.col("bag").bitwiseXOR(salt)).alias(f"leader{i}") for i, salt in enumerate(salts)]
    )
    leaders = F.array_distinct(F.array(*[F.col(f"leader{i}").bitwiseXOR(salt) for i, salt in enumerate(salts)]))
    elected = elected.where("n > 1").select("band", "hash", "n", leaders.alias("leaders"))
    met = members.join(elected, ["band", "hash"]).select(F.col("bag").alias("member"), "n", F.explode("leaders").alias("leader"))
    return met.where("member != leader").groupBy("member", "leader").agg(F.count(F.lit(1)).alias("shared"), F.max("n").alias("most"))


def similarity(left: str, right: str) -> float:
    """Weighted Jaccard similarity of two texts' bags of shingles."""

    def bag(text: str) -> Counter:
        held = _WORD.findall(text)
        return Counter(zip(*(held[i:] for i in range(SHINGLE_WORDS)))) if len(held) >= SHINGLE_WORDS else Counter([tuple(held)])

    a, b = bag(left), bag(right)
    both = sum(min(n, b[x]) for x, n in a.items() if x in b)
    return both / (a.total() + b.total() - both)


def links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (``member``, ``leader``) whose texts are similar enough; ``texts``: ``bag``, ``text``."""

    def compare(batch: pa.RecordBatch) -> dict[str, object]:
        found = [similarity(a, b) for a, b in zip(batch.column("text").to_pylist(), batch.column("other").to_pylist())]
        return {"a": batch.column("member"), "b": batch.column("leader"), "similarity": found}

    of_member = texts.select(F.col("bag").alias("member"), "text")
    of_leader = texts.select(F.col("bag").alias("leader"), F.col("text").alias("other"))
    both = pairs.select("member", "leader").join(of_member, "member").join(of_leader, "leader")
    compared = map_batches(both, "text", compare, "a long, b long, similarity double")
    return compared.where(F.col("similarity") >= SIMILARITY).select("a", "b")


def shingle_copies(texts: DataFrame) -> DataFrame:
    """``bag``, ``size`` and ``shingle`` for each shingle of ``texts`` (``bag``, ``text``); its second copy in a text is another."""

    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        held = batch.column("words")
        doc, shingle = shingle_hashes(held.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.diff(held.offsets.to_numpy()))
        order = np.lexsort((shingle, doc))
        doc, shingle = doc[order], shingle[order]
        first = np.r_[True, (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])]
        place = np.arange(len(doc))
        copy = place - np.maximum.accumulate(np.where(first, place, 0))
        bags = batch.column("bag").to_numpy()
        return {"bag": bags[doc], "size": np.bincount(doc)[doc], "shingle": _mixed(shingle ^ _mixed(copy.astype(np.uint64))).view(np.int64)}

    hashed = texts.select("bag", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    return map_batches(hashed, "words", cut, "bag long, size long, shingle long")


def pairs_across(texts: DataFrame, groups: DataFrame, work: str) -> DataFrame:
    """All pairs (``member``, ``leader``) of ``texts`` in different ``groups`` that may be similar enough; none is missed.

    Two texts of sizes a and b need ``s / (1 + s) * (a + b)`` common shingles for the similarity s, and the first of these
    in any order has the others behind it in both texts. Groups meet before their members do, so a large group's members
    aren't paired with each other.
    """
    copies = write_relation(shingle_copies(texts), f"{work}/shingles")
    common = copies.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
    rarest = Window.partitionBy("bag").orderBy("texts", "shingle")  # one text's shingles
    placed = copies.join(common, "shingle").withColumn("left", F.col("size") - F.row_number().over(rarest) + 1)
    placed = placed.where((F.col("texts") > 1) & (F.col("left") >= SIMILARITY * F.col("size") - 1e-6))
    of_group = groups.select(F.col("node").alias("bag"), "component")
    placed = placed.join(of_group, "bag", "left").select("shingle", "bag", "size", "left", F.coalesce("component", "bag").alias("component"))
    placed = write_relation(placed, f"{work}/placed")

    needed = SIMILARITY / (1 + SIMILARITY)
    shorter = placed.where(F.col("left") >= 2 * needed * F.col("size") - 1e-6).select(
        "shingle", F.col("component").alias("other"), F.col("bag").alias("leader"), F.col("size").alias("other_size"), F.col("left").alias("other_left")
    )
    met = placed.join(shorter.select("shingle", "other").distinct(), "shingle").where("component != other")
    both = met.join(shorter, ["shingle", "other"]).where(
        (F.col("other_size") <= F.col("size"))
        & (F.least("left", "other_left") >= needed * (F.col("size") + F.col("other_size")) - 1e-6)
    )
    return both.select(F.greatest("bag", "leader").alias("member"), F.least("bag", "leader").alias("leader")).distinct()


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` whose ends are in different ``groups``, with ``member_group`` and ``leader_group``."""
    for end in ("member", "leader"):
        of_end = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
        pairs = pairs.join(of_end, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
    return pairs.where("member_group != leader_group")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``group_id`` (the least id in the group), ``group_size`` and ``component`` of each row.

    Texts belong together if a chain of texts joins them in which neighbours have a similarity of 0.8 or more. Texts with
    the same bag of shingles do so at once. Null texts and texts without a word are alone, with a null id only if
    theirs is null. Repeated rows stay repeated and count in the size. Other columns are ignored. The component tells
    groups without an id apart; it is null for texts without a word.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-dedup")
    signatures = write_relation(signed(docs), f"{work}/signatures")
    bags = signatures.groupBy("bag").agg(F.min_by("bands", F.struct("doc_id", "text_hash")).alias("bands"))
    pairs = write_relation(candidates(bags), f"{work}/candidates")
    involved = pairs.select(F.explode(F.array("member", "leader")).alias("bag")).distinct()
    chosen = signatures.join(involved, "bag").groupBy("bag").agg(F.min("text_hash").alias("text_hash"))
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").join(chosen, "text_hash")
    texts = write_relation(texts.dropDuplicates(["bag"]), f"{work}/texts")

    closest = Window.partitionBy("member").orderBy(F.desc("shared"), "leader")  # BANDS * LEADERS rows at most
    ranked = write_relation(pairs.withColumn("rank", F.row_number().over(closest)), f"{work}/ranked")
    found = write_relation(links(ranked.where(F.col("rank") <= FIRST_COMPARED), texts), f"{work}/links1")
    groups = connected_components(found, f"{work}/groups1")
    rest = _apart(ranked.where(F.col("rank") > FIRST_COMPARED), groups)
    found = found.union(write_relation(links(rest, texts), f"{work}/links2"))
    groups = connected_components(found, f"{work}/groups2")

    crowded = _apart(pairs.where("most > 2"), groups)  # of two members one leads
    mixed = crowded.select(F.explode(F.array("member_group", "leader_group")).alias("component")).distinct()
    grouped = texts.join(groups.withColumnRenamed("node", "bag"), "bag", "left").withColumn("component", F.coalesce("component", "bag"))
    open_texts = grouped.join(mixed, "component", "left_semi").select("bag", "text")
    last = write_relation(links(pairs_across(open_texts, groups, work), texts), f"{work}/links3")
    if not last.isEmpty():
        groups = connected_components(found.union(last), f"{work}/groups3")

    named = signatures.select("doc_id", "text_hash", "bag").join(groups.withColumnRenamed("node", "bag"), "bag", "left")
    named = named.withColumn("component", F.coalesce("component", "bag"))
    sizes = named.groupBy("component").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    alone = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    alone = alone.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return named.join(sizes, "component").select("doc_id", "text_hash", "group_id", "group_size", "component").union(
        alone.select(
            "doc_id", "text_hash", F.col("doc_id").alias("group_id"), F.lit(1).cast("long").alias("group_size"), F.lit(None).cast("long").alias("component")
        )
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` less near-duplicates: of each group the row with the least id (and text hash) stays, once.

    Null ids come last. Different texts with the same id, or without one, are different documents.
    """
    alone = F.when(F.col("component").isNull(), F.struct("doc_id", "text_hash")).alias("alone")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = near_duplicate_groups(docs).groupBy("component", alone).agg(F.min(place).alias("first"))
    first = first.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_hash"))
    return docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])
