"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
# The JVM only interprets methods over this many bytes.
LARGEST_COMPILED_METHOD = "8000"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fixturelab",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution stays on so that shuffle partitions coalesce and skewed joins split at run
    time.  Generated methods over 8000 bytes, which the JVM would only interpret, are given up for
    smaller ones; this matters for wide rows of prices.  The session time zone is pinned to UTC because every stored timestamp is UTC.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(METHOD_LIMIT, LARGEST_COMPILED_METHOD)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("FIXTURELAB_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def compile_wide_rows(spark: SparkSession) -> None:
    """Let the session generate smaller methods where one would be too large for the JVM to compile.

    Jobs with form windows call this, as their rows are that wide; a limit the session sets itself stays.
    """
    if spark.conf.get(METHOD_LIMIT, None) is None:
        spark.conf.set(METHOD_LIMIT, LARGEST_COMPILED_METHOD)


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder (set on the context so ``DataFrame.checkpoint`` can use it)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        base = tempfile.mkdtemp(prefix="fixturelab-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder for lineage cuts, model files and stream state under the cluster's shared folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint directory).  Only
    a local-mode session without either setting gets a fresh private folder, because a
    machine-local folder is meaningless to executors on other hosts.
    """
    run = os.urandom(6).hex()
    return f"{checkpoint_base(spark)}/fixturelab/{name}-{run}"
