"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from motefield.sources.files import write_and_read_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="motefield-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's subdirectory of the shared root."""
    return f"{get_shared_root(spark)}/motefield-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, avoiding recomputation and truncating the lineage."""
    return write_and_read_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


def materialize_counted(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count("*").alias("rows")), purpose
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
