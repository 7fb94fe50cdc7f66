"""Fingerprints of documents that tell which pieces two versions don't share.

A fingerprint is an invertible Bloom lookup table of the digests of the text's pieces: each digest is added to one cell of
each of three rows, and a cell keeps how many it holds, their exclusive or, and that of their check sums. The cells of
two versions subtract to those of their difference. A cell with a single digest gives it away; taken out of its other
cells it bares more, until all are empty. If some stay full, the tables were too small, and the pair is tried again
with digests dealt over more tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import map_batches
from starmart.llm.columns import let
from starmart.sources.storage import new_work_dir, write_relation

# About ten words, so that short texts have several pieces too.
PIECE_CHARS = 60
ROW_CELLS = 8
ROWS = 3
# A table of 24 cells gives back about a dozen digests; larger differences are dealt so that each gets about five.
TABLE_DIGESTS = 5
_PEELS = 8
_CELL = "struct<n: int, digest: bigint, checks: bigint>"


def piece_digests(text: Column) -> Column:
    """Distinct digests of a text's pieces: lines, cut after sentences and PIECE_CHARS characters at most; null has none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"([^\n.!?。！？]{{0,{PIECE_CHARS - 1}}}[^\n])"))
    return F.array_distinct(F.transform(pieces, lambda x: F.xxhash64(x)))


def _entry(digest: Column, n: Column, seed: Column) -> Column:
    """A digest with its check sum and its cell in each row."""
    places = let(
        F.xxhash64(digest, seed),
        lambda h: F.array(*[(F.pmod(F.shiftright(h, 8 * r), F.lit(ROW_CELLS)) + r * ROW_CELLS).cast("int") for r in range(ROWS)]),
    )
    return F.struct(n.alias("n"), digest.alias("digest"), _check(digest).alias("checks"), places.alias("places"))


def _lies_in(entry: Column, cell: Column) -> Column:
    """Whether a digest is added to a cell: each row of cells holds it in one place."""
    return entry["places"][F.shiftright(cell, ROW_CELLS.bit_length() - 1)] == cell


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def _add(cell: Column, entry: Column, sign: int) -> Column:
    return F.struct(
        (cell["n"] + sign * entry["n"]).cast("int").alias("n"),
        cell["digest"].bitwiseXOR(entry["digest"]).alias("digest"),
        cell["checks"].bitwiseXOR(entry["checks"]).alias("checks"),
    )


def cells(digests: Column, seed: Column) -> Column:
    """The table of some distinct digests."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("digest"), F.lit(0).cast("long").alias("checks"))
    return let(
        F.transform(digests, lambda d: _entry(d, F.lit(1), seed)),
        lambda entries: F.transform(
            F.sequence(F.lit(0), F.lit(ROWS * ROW_CELLS - 1)),
            lambda j: F.aggregate(
                F.filter(entries, lambda e: _lies_in(e, j)), empty, lambda cell, e: _add(cell, e, 1)
            ),
        ),
    )


def as_text(table: Column, n: Column) -> Column:
    """A table as text, led by the number of its digests."""
    written = F.transform(
        table, lambda c: F.concat_ws(".", F.hex(c["n"]), F.hex(c["digest"]), F.hex(c["checks"].bitwiseAND(0xFFFF)))
    )
    return F.concat_ws(":", n.cast("string"), F.array_join(written, ":"))


def subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["digest"].bitwiseXOR(b["digest"]).alias("digest"),
        a["checks"].bitwiseXOR(b["checks"]).alias("checks")))


def peel(difference: Column, seed: Column) -> Column:
    """``cells`` that stay full and the digests ``found``, each with ``n`` 1 (left only) or -1 (right only)."""

    def step(held: Column, _: Column) -> Column:
        single = F.filter(
            held["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == _check(c["digest"]))
        )
        bare = F.array_distinct(F.transform(single, lambda c: _entry(c["digest"], c["n"], seed)))
        return let(
            bare,
            lambda entries: F.when(F.size(entries) == 0, held).otherwise(F.struct(
                F.transform(held["cells"], lambda cell, j: F.aggregate(
                    F.filter(entries, lambda e: _lies_in(e, j)), cell, lambda c, e: _add(c, e, -1)
                )).alias("cells"),
                F.concat(held["found"], F.transform(entries, lambda e: F.struct(e["n"].alias("n"), e["digest"].alias("digest")))).alias("found"),
            )),
        )

    start = F.struct(
        difference.cast(f"array<{_CELL}>").alias("cells"),
        F.array().cast("array<struct<n: int, digest: bigint>>").alias("found"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(_PEELS)), start, step)


def _mixed(digests: np.ndarray, seed: int) -> np.ndarray:
    """Well mixed 64-bit numbers for digests; other ones for each seed."""
    x = digests ^ np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _try_tables(
    digests: np.ndarray, signs: np.ndarray, pairs: np.ndarray, tables: np.ndarray, attempt: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal each pair's digests over its number of ``tables`` and peel them: whether all came out, and both counts."""
    first = np.cumsum(tables) - tables
    pair_of = np.repeat(np.arange(len(tables)), tables)
    size = ROWS * ROW_CELLS

    def places(digest: np.ndarray, table: np.ndarray) -> list[np.ndarray]:
        h = _mixed(digest, 3 * attempt)
        return [table * size + r * ROW_CELLS + (h >> np.uint64(8 * r)).astype(np.int64) % ROW_CELLS for r in range(ROWS)]

    def check(digest: np.ndarray) -> np.ndarray:
        return _mixed(digest, 3 * attempt + 1)

    n = np.zeros(len(pair_of) * size, np.int64)
    held, checks = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)

    def add(digest: np.ndarray, sign: np.ndarray, cells_of: list[np.ndarray]) -> None:
        for cell in cells_of:
            np.add.at(n, cell, sign)
            np.bitwise_xor.at(held, cell, digest)
            np.bitwise_xor.at(checks, cell, check(digest))

    dealt = first[pairs] + (_mixed(digests, 3 * attempt + 2) % tables[pairs].astype(np.uint64)).astype(np.int64)
    add(digests, signs, places(digests, dealt))
    only_left, only_right = np.zeros(len(tables), np.int64), np.zeros(len(tables), np.int64)
    while True:
        single = (np.abs(n) == 1) & (checks == check(held))
        cell = np.flatnonzero(single)
        cells_of = places(held[cell], cell // size)
        new = np.ones(len(cell), bool)  # a digest may stand alone in several cells: its first one counts
        for r in range(ROWS):
            earlier = cells_of[r]
            new &= ~((earlier < cell) & single[earlier] & (held[earlier] == held[cell]))
        cell, cells_of = cell[new], [c[new] for c in cells_of]
        if not len(cell):
            break
        digest, sign, pair = held[cell], n[cell], pair_of[cell // size]
        only_left += np.bincount(pair[sign == 1], minlength=len(tables))
        only_right += np.bincount(pair[sign == -1], minlength=len(tables))
        add(digest, -sign, cells_of)
    full = np.flatnonzero((n != 0) | (held != 0) | (checks != 0))
    whole = np.bincount(pair_of[full // size], minlength=len(tables)) == 0
    return whole, only_left, only_right


def recover(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many digests only the left and only the right one of each pair has; more tables until all are recovered."""
    sides = []
    for side, sign in ((left, 1), (right, -1)):
        lengths = pc.fill_null(pc.list_value_length(side), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        digests = side.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        sides.append((digests, np.full(len(digests), sign), np.repeat(np.arange(len(side)), lengths)))
    digests, signs, pairs = (np.concatenate(x) for x in zip(*sides))
    only_left, only_right = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
    waiting, tables, attempt = np.arange(len(left)), np.ones(len(left), np.int64), 1
    while len(waiting):
        held = np.bincount(pairs, minlength=len(waiting))
        tables = np.maximum(2 * tables, -(-held // TABLE_DIGESTS))
        whole, lefts, rights = _try_tables(digests, signs, pairs, tables, attempt)
        only_left[waiting[whole]], only_right[waiting[whole]] = lefts[whole], rights[whole]
        left_over = ~whole[pairs]
        digests, signs = digests[left_over], signs[left_over]
        pairs = (np.cumsum(~whole) - 1)[pairs[left_over]]
        waiting, tables, attempt = waiting[~whole], tables[~whole], attempt + 1
    return only_left, only_right


def _first_try(left_cells: Column, right_cells: Column) -> Column:
    """What the fingerprints alone tell of two versions: the numbers of digests that one side has, null if too many."""
    return let(
        peel(subtract(left_cells, right_cells), F.lit(0)),
        lambda p: F.when(
            F.forall(p["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0) & (c["checks"] == 0)),
            F.struct(
                F.size(F.filter(p["found"], lambda x: x["n"] == 1)).alias("only_left"),
                F.size(F.filter(p["found"], lambda x: x["n"] == -1)).alias("only_right"),
            ),
        ),
    )


def _likeness(own: pa.Array, other: pa.Array, tried: pa.Array) -> pa.Array:
    """The share of all digests that both have, 1 for two empty texts; null where there is no other text."""
    there = other.is_valid().to_numpy(zero_copy_only=False)
    only_left, only_right = (
        pc.fill_null(pc.struct_field(tried, i), 0).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1)
    )
    again = np.flatnonzero(there & tried.is_null().to_numpy(zero_copy_only=False))
    only_left[again], only_right[again] = recover(own.take(pa.array(again)), other.take(pa.array(again)))
    held = pc.list_value_length(own).to_numpy(zero_copy_only=False).astype(np.int64)
    union = held + only_right
    share = np.where(union == 0, 1.0, (held - only_left) / np.maximum(union, 1))
    return pa.array(share, mask=~there)


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of two versions of each document and how alike they, and it and its neighbour, are.

    ``texts``: ``doc_id``, ``text``, ``edited_text`` and ``next_id``, the neighbour's id. Null counts as empty; a neighbour
    that isn't there leaves ``near_next`` null, and of rows that share its id one counts. Repeated rows stay repeated.
    Adds ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` (0 to 1) to the columns besides the
    texts. Digests are stored once in the session's shared folder. A pair whose fingerprints differ too much is
    tried again with more tables where it stands, so nothing but the digests is moved.
    """
    work = new_work_dir(texts.sparkSession, "fingerprints")
    others = [name for name in texts.columns if name not in ("text", "edited_text", "next_id")]
    digests = texts.select(
        *others, "next_id", piece_digests(F.col("text")).alias("own"), piece_digests(F.col("edited_text")).alias("edited")
    )
    stored = write_relation(digests, f"{work}/digests")
    next_ones = stored.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next")).dropDuplicates(["next_id"])

    def results(own: Column, edited: Column, following: Column) -> Column:
        return F.struct(
            as_text(own, F.size("own")).alias("fingerprint"),
            as_text(edited, F.size("edited")).alias("edited_fingerprint"),
            _first_try(own, edited).alias("tried_edited"),
            F.when(F.col("next").isNotNull(), _first_try(own, following)).alias("tried_next"),
        )

    seed = F.lit(0)
    compared = let(cells(F.col("own"), seed), lambda own: let(cells(F.col("edited"), seed), lambda edited: let(
        cells(F.coalesce("next", F.array().cast("array<bigint>")), seed), lambda following: results(own, edited, following))))
    pairs = stored.join(next_ones, "next_id", "left").select(*others, "own", "edited", "next", compared.alias("compared"))

    def compare(batch: pa.RecordBatch) -> dict[str, object]:
        own, tried = batch.column("own"), batch.column("compared")
        return {name: batch.column(name) for name in others} | {
            "fingerprint": pc.struct_field(tried, "fingerprint"),
            "edited_fingerprint": pc.struct_field(tried, "edited_fingerprint"),
            "near_edited": _likeness(own, batch.column("edited"), pc.struct_field(tried, "tried_edited")),
            "near_next": _likeness(own, batch.column("next"), pc.struct_field(tried, "tried_next")),
        }

    kept = ", ".join(f"`{name}` {kind}" for name, kind in texts.select(*others).dtypes)
    return map_batches(
        pairs, "own", compare, f"{kept}, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
