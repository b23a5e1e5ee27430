"""Session defaults and the shared work area where jobs keep their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every tripkit job relies on: wall-clock times are compared in UTC,
# adaptive execution re-plans joins and partition counts from runtime sizes and
# splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tripkit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the tripkit defaults; `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and quarantines below it, so a
    lost executor never takes job state with it.  The setting is read, never
    invented: a session without it is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; tripkit jobs keep their tables there")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`; runs never share or reuse folders."""
    return f"{work_root(spark)}/tripkit/{job}/{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast `df` only when it provably holds at most `max_rows` rows.

    The check reads at most ``max_rows + 1`` rows.  Above the bound the frame is
    returned unhinted and the planner falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False
