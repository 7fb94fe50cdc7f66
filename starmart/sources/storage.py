"""Stored warehouse state on shared storage.

State is plain Parquet. A run never writes into the state it reads: it writes every relation of the
new state under a fresh location and writes a commit marker last. A reader only accepts a location
whose marker exists, so a run that stops part-way leaves the previous state intact and its partial
output is simply never referenced. Only ``discard_work_dir`` and
``scratch_dir`` delete, and only what this process made.

A state may keep a relation in parts, such as the months of a fact, and may refer to parts that an earlier
state wrote. So a run rewrites only what it changes, and each state still reads as a whole.

Working folders live under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), which
every executor can reach; a local folder is only created where that setting is unset (local runs and
tests).
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import packed_key, unpacked_key

COMMIT_MARKER = "_state_committed"
_made: set[str] = set()  # the working folders that this process has named


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set to a local folder only when unset."""
    root = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A location under the shared root that no earlier call has used."""
    path = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def discard_work_dir(spark: SparkSession, path: str) -> None:
    """Delete the unfinished output of a run in a location from ``new_work_dir``.

    A location that this process didn't name itself is refused, and so is a committed state.
    """
    if path not in _made:
        raise ValueError(f"{path} wasn't made here")
    if StateLocation(path).is_committed(spark):
        raise ValueError(f"the state at {path} is complete")
    _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _made.remove(path)


@contextmanager
def scratch_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh location for intermediate rows, which are deleted when the context ends."""
    path = new_work_dir(spark, label)
    try:
        yield path
    finally:
        _delete(spark, path)


def relation_writer(df: DataFrame, mode: str = "errorifexists") -> DataFrameWriter:
    """A writer for stored relations. Zstandard also shrinks hashed keys, which fill much of the facts and histories."""
    return df.write.mode(mode).option("compression", "zstd")


def write_relation(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a fresh ``path`` and return the stored copy (cuts the lineage)."""
    writer = relation_writer(df)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


PARTS = "_parts"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # the folder name that Spark gives to rows without a value


class Part(NamedTuple):
    """Rows of a relation that share a value (None where they have none), and the folder that holds them."""

    value: str | None
    folder: str
    rows: int


class StateLocation:
    """One stored warehouse state: a folder of relations plus a commit marker written last."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._parts: dict[str, list[Part]] = {}

    def relation_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        return write_relation(df, self.relation_path(name), partition_by)

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        value: Column,
        kept: Sequence[Part] = (),
        dealt: bool = False,
        hashed: Sequence[str] = (),
        derived: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Write ``df`` in one part per text ``value`` beside the ``kept`` parts of an earlier state; returns all rows.

        Large parts are spread over several tasks, small ones share one. Rows that are ``dealt`` already, such as those
        from the files of earlier parts, are written by the tasks that hold them, without a shuffle. Columns with ``hashed`` keys travel as bytes, and
        those ``derived`` from other columns of their row are computed after the shuffle.
        """
        spark, path = df.sparkSession, self.relation_path(name)
        rows = df.withColumn("part", value)
        if not dealt:
            derived = derived or {}
            packed = rows.drop(*derived).withColumns({c: packed_key(c) for c in hashed}).hint("rebalance", "part")
            rows = packed.withColumns({c: unpacked_key(c) for c in hashed} | derived).select(*rows.columns)
        relation_writer(rows).partitionBy("part").parquet(path)
        stored = spark.read.schema(rows.schema).parquet(path)
        counts = stored.groupBy("part").count().collect()  # one row a part
        written = [Part(r["part"], f"{path}/part={r['part'] or NO_VALUE}", r["count"]) for r in counts]
        if not written and not kept:
            written = [Part(None, f"{path}/empty", 0)]
            write_relation(df.limit(0), written[0].folder)
        self.refer(name, [*kept, *written])
        return self._read_parts(spark, name)

    def refer(self, name: str, parts: Sequence[Part]) -> None:
        """Let this state have a relation whose ``parts`` lie where they are, also in other states."""
        self._parts[name] = list(parts)

    def parts(self, spark: SparkSession, name: str) -> list[Part]:
        """The parts of a committed relation; none where it was written as a whole."""
        if not self._parts:
            if not self.is_committed(spark):
                raise ValueError(f"state at {self.path} was never committed")
            for r in spark.read.parquet(f"{self.path}/{PARTS}").collect():  # a row a part, such as a month
                self._parts.setdefault(r["relation"], []).append(Part(r["value"], r["folder"], r["rows"]))
        return self._parts.get(name, [])

    def _read_parts(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(*[part.folder for part in self._parts[name]])

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self._read_parts(spark, name) if self.parts(spark, name) else spark.read.parquet(self.relation_path(name))

    def commit(self, spark: SparkSession, summary: DataFrame) -> DataFrame:
        """Write the list of parts, then the marker (the run's relation summary); only now is the state readable."""
        rows = [(name, *part) for name, parts in self._parts.items() for part in parts]
        parts = spark.createDataFrame(rows, "relation string, value string, folder string, rows long")
        parts.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/{PARTS}")
        marker = summary.withColumn("committed", F.lit(True))
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/{COMMIT_MARKER}")
        return self.summary(spark)

    def is_committed(self, spark: SparkSession) -> bool:
        return is_stored(spark, f"{self.path}/{COMMIT_MARKER}")

    def summary(self, spark: SparkSession) -> DataFrame:
        """The relations of a committed state with their row counts."""
        return spark.read.parquet(f"{self.path}/{COMMIT_MARKER}").drop("committed")


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a relation can be read at ``path``; other errors than its absence are raised."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def publish_view(df: DataFrame, layer: str, name: str) -> str:
    """Expose a relation by name in its layer without storing rows (a temporary view)."""
    view = f"{layer}_{name}"
    df.createOrReplaceTempView(view)
    return view


def publish_table(df: DataFrame, path: str, descriptions: dict[str, str] | None = None) -> DataFrame:
    """Fully rebuild a stored relation at a fresh ``path``, with optional column descriptions.

    Descriptions travel as column comments in the stored schema, so every reader sees them.
    """
    out = df
    for col, text in (descriptions or {}).items():
        out = out.withMetadata(col, {"comment": text})
    return write_relation(out, path)
