"""A stored catalogue: relations kept under their layer and name, with descriptions, for any later session.

The catalogue needs no database. A folder holds ``<layer>/<relation>`` as Parquet, whose schema carries the column
descriptions, and the list of all relations and columns, which is written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.storage import publish_table, publish_view, write_relation

DICTIONARY = "_dictionary"
DICTIONARY_SCHEMA = (
    "layer string, relation string, position int, column_name string, data_type string, "
    "relation_description string, column_description string"
)


class Catalogue:
    """Relations by layer and name below ``path``; ``publish`` fills a new catalogue, ``finish`` makes it readable."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._rows: list[tuple] = []

    def publish(self, layer: str, relation: str, df: DataFrame, description: str, columns: dict[str, str]) -> DataFrame:
        """Store a relation with its description and those of all its columns."""
        silent = [c for c in df.columns if not columns.get(c, "").strip()]
        if silent or not description.strip():
            raise ValueError(f"{layer}.{relation} lacks a description of {silent or 'itself'}")
        stored = publish_table(df, f"{self.path}/{layer}/{relation}", columns)
        self._rows += [
            (layer, relation, i, name, kind, description, columns[name]) for i, (name, kind) in enumerate(stored.dtypes, 1)
        ]
        return stored

    def finish(self, spark: SparkSession) -> DataFrame:
        """Write the list of what was published; returns it."""
        rows = spark.createDataFrame(self._rows, DICTIONARY_SCHEMA).coalesce(1)
        return write_relation(rows, f"{self.path}/{DICTIONARY}")

    def dictionary(self, spark: SparkSession) -> DataFrame:
        """One row per column of every relation, with types and descriptions."""
        return spark.read.parquet(f"{self.path}/{DICTIONARY}")

    def read(self, spark: SparkSession, layer: str, relation: str) -> DataFrame:
        """A relation by layer and name."""
        if self.dictionary(spark).where((F.col("layer") == layer) & (F.col("relation") == relation)).isEmpty():
            raise ValueError(f"the catalogue at {self.path} has no relation {layer}.{relation}")
        return spark.read.parquet(f"{self.path}/{layer}/{relation}")

    def register(self, spark: SparkSession) -> list[str]:
        """Give this session every relation as a view ``<layer>_<relation>`` for SQL; returns the names."""
        named = self.dictionary(spark).select("layer", "relation").distinct().collect()  # one row a relation
        return [publish_view(spark.read.parquet(f"{self.path}/{r.layer}/{r.relation}"), r.layer, r.relation) for r in named]
