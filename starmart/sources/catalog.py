"""Declared source schemas and conformed reads of the raw extracts.

Every raw extract is read against its declared column list: declared columns are cast to their
declared type, a missing optional column becomes a typed NULL column (so the same models run on
narrower extracts), a missing key column fails the build, and unexpected extra columns are ignored.
Only the declared columns reach the plan, so Parquet column pruning applies from the first scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared columns of each raw extract, in delivery order, with their delivered types.
SOURCE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "region": [("r_regionkey", "bigint"), ("r_name", "string"), ("r_comment", "string")],
    "nation": [
        ("n_nationkey", "bigint"),
        ("n_name", "string"),
        ("n_regionkey", "bigint"),
        ("n_comment", "string"),
    ],
    "customer": [
        ("c_custkey", "bigint"),
        ("c_name", "string"),
        ("c_address", "string"),
        ("c_phone", "string"),
        ("c_nationkey", "bigint"),
        ("c_acctbal", "double"),
        ("c_mktsegment", "string"),
        ("c_comment", "string"),
    ],
    "orders": [
        ("o_orderkey", "bigint"),
        ("o_custkey", "bigint"),
        ("o_orderstatus", "string"),
        ("o_totalprice", "double"),
        ("o_orderdate", "string"),
        ("o_orderpriority", "string"),
        ("o_clerk", "string"),
        ("o_shippriority", "int"),
        ("o_comment", "string"),
    ],
    "lineitem": [
        ("l_orderkey", "bigint"),
        ("l_partkey", "bigint"),
        ("l_suppkey", "bigint"),
        ("l_linenumber", "int"),
        ("l_quantity", "double"),
        ("l_extendedprice", "double"),
        ("l_discount", "double"),
        ("l_tax", "double"),
        ("l_returnflag", "string"),
        ("l_linestatus", "string"),
        ("l_shipdate", "string"),
        ("l_commitdate", "string"),
        ("l_receiptdate", "string"),
        ("l_shipinstruct", "string"),
        ("l_shipmode", "string"),
        ("l_comment", "string"),
    ],
    "customer_log": [
        ("c_custkey", "bigint"),
        ("c_changed", "string"),
        ("c_op", "string"),
        ("c_name", "string"),
        ("c_address", "string"),
        ("c_phone", "string"),
        ("c_nationkey", "bigint"),
        ("c_acctbal", "double"),
        ("c_mktsegment", "string"),
        ("c_tier", "string"),
    ],
}

# Key columns without which a build cannot start.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "region": ("r_regionkey",),
    "nation": ("n_nationkey",),
    "customer": ("c_custkey",),
    "orders": ("o_orderkey",),
    "lineitem": ("l_orderkey", "l_linenumber"),
    "customer_log": ("c_custkey", "c_changed"),
}

# Type each raw column takes in staging; date texts are parsed leniently and are not listed.
STAGING_TYPES: dict[str, str] = {
    "r_regionkey": "bigint",
    "n_nationkey": "bigint",
    "n_regionkey": "bigint",
    "c_custkey": "bigint",
    "c_nationkey": "bigint",
    "c_acctbal": "decimal(18,2)",
    "o_orderkey": "bigint",
    "o_custkey": "bigint",
    "o_totalprice": "decimal(18,2)",
    "o_shippriority": "bigint",
    "l_orderkey": "bigint",
    "l_partkey": "bigint",
    "l_suppkey": "bigint",
    "l_linenumber": "bigint",
    "l_quantity": "decimal(18,2)",
    "l_extendedprice": "decimal(18,2)",
    "l_discount": "decimal(18,4)",
    "l_tax": "decimal(18,4)",
}

DATE_TEXT_COLUMNS = frozenset(
    {"o_orderdate", "l_shipdate", "l_commitdate", "l_receiptdate"}
)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def table_path(location: str, table: str) -> str:
    """Path of one extract inside a delivery folder (one Parquet dataset per table)."""
    return f"{location.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, location: str, kind: str, table: str | None = None) -> DataFrame:
    """Read one raw extract of ``kind`` (region, nation, customer, orders, lineitem) and conform it."""
    declared = SOURCE_SCHEMAS[kind]
    raw = spark.read.parquet(table_path(location, table or kind))
    present = {f.name: f.dataType for f in raw.schema.fields}
    missing_required = [c for c in REQUIRED_COLUMNS[kind] if c not in present]
    if missing_required:
        raise ValueError(f"extract {table or kind!r} lacks required column(s) {missing_required}")
    cols = []
    for name, dtype in declared:
        want = _TYPES[dtype]
        if name not in present:
            cols.append(F.lit(None).cast(want).alias(name))
        elif present[name] == want:
            cols.append(F.col(name))
        elif name in DATE_TEXT_COLUMNS and isinstance(present[name], (T.DateType, T.TimestampNTZType, T.TimestampType)):
            cols.append(F.date_format(F.col(name).cast("date"), "yyyy-MM-dd").alias(name))
        else:
            cols.append(F.col(name).try_cast(want).alias(name))
    return raw.select(*cols)


def read_tables(spark: SparkSession, location: str, kind: str, tables: tuple[str, ...]) -> DataFrame:
    """Read and stack several deliveries of one extract (for appended order and line feeds)."""
    frames = [read_source(spark, location, kind, t) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass(frozen=True)
class Delivery:
    """The raw extracts one scheduled run reads, and the run's timestamp.

    ``customer`` is a full extract that replaces the previous one, ``orders`` and ``lineitem`` list
    every delivery received so far (they are appended feeds), ``as_of`` is the run's clock.
    """

    location: str
    as_of: str
    region: tuple[str, ...] = ("src_region",)
    nation: tuple[str, ...] = ("src_nation",)
    customer: tuple[str, ...] = ("src_customer",)
    orders: tuple[str, ...] = ("src_orders",)
    lineitem: tuple[str, ...] = ("src_lineitem",)

    def read(self, spark: SparkSession, kind: str) -> DataFrame:
        return read_tables(spark, self.location, kind, getattr(self, kind))

    def with_as_of(self, as_of: str) -> Delivery:
        return replace(self, as_of=as_of)


FIRST_RUN_AS_OF = "2024-07-01 00:00:00"
SECOND_RUN_AS_OF = "2024-12-01 00:00:00"


def first_delivery(location: str, as_of: str = FIRST_RUN_AS_OF) -> Delivery:
    """The first load: one extract of each table."""
    return Delivery(location=location, as_of=as_of)


def second_delivery(location: str, as_of: str = SECOND_RUN_AS_OF) -> Delivery:
    """The next scheduled run: a new full customer extract, orders and lines of both deliveries."""
    return Delivery(
        location=location,
        as_of=as_of,
        customer=("src2_customer",),
        orders=("src_orders", "src2_orders"),
        lineitem=("src_lineitem", "src2_lineitem"),
    )


def new_in_second_delivery(location: str, as_of: str = SECOND_RUN_AS_OF) -> Delivery:
    """The next scheduled run's new extracts alone: the full customer extract, and the orders and lines that came."""
    return Delivery(
        location=location, as_of=as_of, customer=("src2_customer",), orders=("src2_orders",), lineitem=("src2_lineitem",)
    )
