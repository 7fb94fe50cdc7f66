"""SparkSession settings the jobs are designed for.

Adaptive execution re-plans joins and partition counts from runtime sizes and splits skewed join
partitions (a single customer or supplier may hold a large share of rows). The jobs use zoneless
timestamps and dates only, so they never depend on the session time zone.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "starmart") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package: Spark sends it to them unless PYTHONPATH already names its folder."""
    home = Path(__file__).resolve().parents[1]
    if str(home) not in os.environ.get("PYTHONPATH", "").split(os.pathsep):
        _send(spark.sparkContext.applicationId, home)


@lru_cache(maxsize=1)
def _send(application: str, home: Path) -> None:
    archive = Path(tempfile.mkdtemp(prefix=f"{application}-")) / "starmart"  # read by the driver alone
    SparkSession.active().sparkContext.addPyFile(shutil.make_archive(str(archive), "zip", home, "starmart"))
