"""Packing of token pieces into sequences of fixed capacity by a grouping genetic algorithm.

A candidate solution is a list of bins, not of positions. A child takes whole well-filled bins from one parent,
keeps the bins of the other that share no piece with them, and places the displaced pieces by best fit, largest
first. Pieces are dealt at random into problems of bounded size; islands evolve candidates for each problem apart,
then pass their best to the next island and go on, and the best candidate of all islands stands. Pieces of its
loosest bins go to the next level, where those of all problems are dealt anew, until one problem holds them all.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import map_batches
from starmart.llm.word_encoder import read_tokenizer, worker_encoder
from starmart.session import ship_package
from starmart.sources.storage import new_work_dir, write_relation

PROBLEM_PIECES = 4_000
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 4
POPULATION = 4
LOOSE_FILL = 0.97
MAX_TASKS = 2_000

Bins = list[list[int]]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of ``capacity`` ids; the last may be shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers). Null and empty texts give one piece with the end alone. Repeated rows
    stay repeated. Other columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        rows = [
            (doc_id, start // step, start // 4, ids[start : start + step])
            for doc_id, ids in zip(
                batch.column("doc_id").to_pylist(),
                (ids + end for ids in worker_encoder(definition).encode(batch.column("text"))),
            )
            for start in range(0, len(ids), step)
        ]
        doc_ids, pieces, starts, parts = zip(*rows) if rows else ((), (), (), ())
        return {"doc_id": doc_ids, "piece": pieces, "start": starts, "length": [len(x) // 4 for x in parts], "ids": parts}

    columns = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "text", cut, columns)


def best_fit(order: list[int], lengths: list[int], capacity: int, bins: Bins) -> Bins:
    """Put each piece of ``order`` into the bin with the least space that takes it, or a new one."""
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set if a bin has s places left
    for k, held in enumerate(bins):
        space = capacity - sum(lengths[i] for i in held)
        by_space[space].append(k)
        spaces |= 1 << space
    for i in order:
        length = lengths[i]
        wide_enough = spaces >> length
        if wide_enough:
            space = length + (wide_enough & -wide_enough).bit_length() - 1
            k = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
            bins[k].append(i)
        else:
            space, k = capacity, len(bins)
            bins.append([i])
        by_space[space - length].append(k)
        spaces |= 1 << (space - length)
    return bins


def fitness(bins: Bins, lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among as many, those with full and nearly empty bins."""
    return -len(bins), sum((sum(lengths[i] for i in held) / capacity) ** 2 for held in bins)


def cross(giver: Bins, taker: Bins, lengths: list[int], capacity: int, chance: random.Random) -> Bins:
    """A child of two candidates; see the module's description."""
    fills = [sum(lengths[i] for i in held) for held in giver]
    well_filled = [held for held, fill in zip(giver, fills) if fill >= LOOSE_FILL * capacity and chance.random() < 0.5]
    taken = {i for held in well_filled for i in held}
    child, displaced = [list(held) for held in well_filled], []
    for held in taker:
        if taken.isdisjoint(held):
            # A few loose bins are opened too, so that their pieces can find better places.
            if sum(lengths[i] for i in held) < LOOSE_FILL * capacity and chance.random() < 0.3:
                displaced += held
            else:
                child.append(list(held))
        else:
            displaced += [i for i in held if i not in taken]
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(displaced, lengths, capacity, child)


def evolve(lengths: list[int], capacity: int, elites: list[Bins], seed: int) -> Bins:
    """The best candidate after some generations that begin with ``elites``."""
    chance = random.Random(seed)
    fewest = -(-sum(lengths) // capacity)
    largest_first = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    population = [*elites] or [best_fit(largest_first, lengths, capacity, [])]
    for bins in population:
        if len(bins) == fewest:  # no candidate can be better
            return bins
    while len(population) < POPULATION:
        shaken = sorted(largest_first, key=lambda i: -lengths[i] * chance.uniform(0.9, 1.0))
        population.append(best_fit(shaken, lengths, capacity, []))

    def rate(bins: Bins) -> tuple[int, float]:
        return fitness(bins, lengths, capacity)

    population.sort(key=rate, reverse=True)
    for _ in range(GENERATIONS):
        if len(population[0]) == fewest:
            break
        children = [cross(*chance.sample(population, 2), lengths, capacity, chance) for _ in range(POPULATION)]
        population = sorted(population + children, key=rate, reverse=True)[:POPULATION]
    return population[0]


def _epoch(problems: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Evolve each row's problem from its ``elites`` (the bin of each piece, one list per candidate)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.itertuples():
                lengths = row.lengths.tolist()
                elites = []
                for places in row.elites:
                    bins: Bins = [[] for _ in range(int(max(places)) + 1)]
                    for i, k in enumerate(places):
                        bins[k].append(i)
                    elites.append(bins)
                places = [0] * len(lengths)
                for k, held in enumerate(evolve(lengths, capacity, elites, hash((row.problem, row.island, epoch)))):
                    for i in held:
                        places[i] = k
                found.append(places)
            yield frame[["problem", "island"]].assign(places=found)

    return problems.select("problem", "island", "lengths", "elites").mapInPandas(
        run, "problem long, island int, places array<int>"
    )


def _all_optimal(best: DataFrame, lengths: DataFrame, capacity: int) -> bool:
    """Whether each problem has a candidate that fills as few bins as its pieces need at least."""
    bins = best.groupBy("problem").agg((F.min(F.array_max("places")) + 1).alias("bins"))
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)
    fewest = lengths.select("problem", F.ceil(total / capacity).alias("fewest"))
    return bins.join(fewest, "problem").where("bins > fewest").isEmpty()


def _solve(pieces: DataFrame, problems: int, capacity: int, work: str) -> DataFrame:
    """``pieces`` (``key``, ``length``) with the ``problem`` and ``bin`` that each is in."""
    spark = pieces.sparkSession
    dealt = pieces.withColumn("problem", F.pmod(F.xxhash64("key"), F.lit(problems)))
    gathered = dealt.groupBy("problem").agg(F.sort_array(F.collect_list(F.struct("length", "key"))).alias("pieces"))
    gathered = write_relation(gathered, f"{work}/problems")  # PROBLEM_PIECES a row on average
    lengths = gathered.select("problem", F.expr("transform(pieces, p -> int(p.length))").alias("lengths"))
    islands = lengths.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    islands = islands.repartition(min(problems * ISLANDS, MAX_TASKS), "problem", "island")
    starts = islands.withColumn("elites", F.expr("cast(array() as array<array<int>>)"))
    for epoch in range(EPOCHS):
        best = write_relation(_epoch(starts, capacity, epoch), f"{work}/epoch{epoch}")
        if _all_optimal(best, lengths, capacity):
            break
        moved = best.select("problem", ((F.col("island") + 1) % ISLANDS).alias("island"), "places").union(best)
        arrived = moved.groupBy("problem", "island").agg(F.collect_list("places").alias("elites"))
        starts = islands.join(arrived, ["problem", "island"])
    bins = F.array_max("places").alias("bins")
    chosen = best.groupBy("problem").agg(F.min_by("places", F.struct(bins, "island")).alias("places"))
    placed = gathered.join(chosen, "problem").selectExpr("problem", "inline(arrays_zip(pieces, places))")
    return placed.select("pieces.key", "pieces.length", "problem", F.col("places").alias("bin"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (without gaps from 0) to ``pieces``, in as few sequences as can be found.

    ``pieces`` has a column ``length`` (1 to ``capacity``); others stay as they are, but for ``sequence_id``,
    ``offset`` and ``piece_key``, which are dropped before. Rows may repeat; each gets a place of its own. An empty table stays empty. The rows are stored once in the session's shared folder, so keep wide
    columns out.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    work = new_work_dir(spark, "packing")
    rest = pieces.drop("sequence_id", "offset", "piece_key").withColumn("piece_key", F.monotonically_increasing_id())
    stored = write_relation(rest, f"{work}/pieces")
    waiting = stored.select(F.col("piece_key").alias("key"), "length")
    full = waiting.where(F.col("length") == capacity)
    done = [full.select("key", (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    waiting, level, last = waiting.where(F.col("length") < capacity), 0, 0
    while n := waiting.count():
        problems = -(-n // PROBLEM_PIECES)
        # When hardly any piece has found its place, another deal would find none either.
        final = problems == 1 or last and n > 0.9 * last
        solved = write_relation(_solve(waiting, problems, capacity, f"{work}/level{level}"), f"{work}/solved{level}")
        bins = solved.groupBy("problem", "bin").agg(
            F.sum("length").alias("fill"), F.sort_array(F.collect_list(F.struct("key", "length"))).alias("held")
        )
        kept = bins if final else bins.where(F.col("fill") >= LOOSE_FILL * capacity)
        offsets = F.expr("transform(held, (p, i) -> aggregate(slice(held, 1, i), 0L, (n, q) -> n + q.length))")
        placed = kept.select(
            (F.lit(level << 56) + F.col("problem") * (1 << 24) + F.col("bin")).alias("sequence_id"),
            F.explode(F.arrays_zip(F.col("held.key").alias("key"), offsets.alias("offset"))).alias("p"),
        )
        done.append(placed.select("p.key", "sequence_id", "p.offset"))
        if final:
            break
        loose = bins.where(F.col("fill") < LOOSE_FILL * capacity).select(F.explode("held").alias("p"))
        waiting, level, last = loose.select("p.key", "p.length"), level + 1, n
    places = done[0]
    for more in done[1:]:
        places = places.union(more)
    return stored.join(places.withColumnRenamed("key", "piece_key"), "piece_key").drop("piece_key")
