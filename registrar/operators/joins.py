"""Join helpers: size-checked broadcasts and session checkpoint folders."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension that is shipped to every task instead of shuffled.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that the side is small.

    Dimensions (cities, categories, aliases) are small by nature, but nothing
    enforces it; past the limit the join falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``. Only a
    local-mode session without either gets a fresh scratch folder; a cluster
    session without one is an error, because machine-local folders are not
    visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="registrar-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def left_join_nullable(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on a key that may be NULL on the left, without a NULL hot spot.

    Rows whose key is NULL can never match, but a shuffled join would still
    send all of them to one partition. They bypass the join and get NULL
    right-hand columns instead.
    """
    has_key = F.col(key).isNotNull()
    joined = left.filter(has_key).join(right, key, "left")
    missing = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key
    ]
    bypass = left.filter(~has_key).select("*", *missing)
    return joined.unionByName(bypass)


def attach_row(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Attach the one row of a global aggregate (an ``agg`` without grouping) to every row.

    The right side holds exactly one row by construction, so this adds
    columns without multiplying rows; it is broadcast to avoid a shuffle.
    """
    return df.crossJoin(F.broadcast(single_row))
