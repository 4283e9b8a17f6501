"""Small helpers around the active SparkSession: table loading, scratch folders
and bounded collection of small results."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, Row, SparkSession

# Largest number of rows we accept from a "small" side before it may be
# broadcast or pulled to the driver. Anything larger takes the shuffle path.
SMALL_SIDE_ROWS = 100_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def collect_bounded(df: DataFrame, limit: int = SMALL_SIDE_ROWS) -> list[Row] | None:
    """Collect ``df`` when it has at most ``limit`` rows, else return ``None``.

    Only ``limit + 1`` rows ever reach the driver, so the check itself is
    bounded whatever the size of ``df``.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return rows


def one_row(df: DataFrame) -> Row:
    """Collect a DataFrame that is known to hold exactly one row (a global aggregate)."""
    rows = df.collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    return rows[0]


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a fresh folder below the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory). Jobs that need to cut lineage or stage output write
    here, never to a machine-local temporary folder. Only a session that runs in one
    local process may leave the setting unset; it then gets a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/tessera-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later passes.

    With a checkpoint folder configured the result is checkpointed there (the
    lineage is cut, so a lost executor costs a re-read, not a recompute);
    otherwise it is persisted to memory and disk.
    """
    spark = df.sparkSession
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def buckets_for(count: int, target_rows: int) -> int:
    """Number of ordered buckets so each holds about ``target_rows`` rows."""
    if count <= 0:
        return 1
    return math.ceil(count / target_rows)
