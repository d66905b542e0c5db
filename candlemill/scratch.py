"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from candlemill.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "spark.candlemill.runFolder"


def _checkpoint_folder(spark: SparkSession) -> str:
    """The application's own folder below `spark.checkpoint.dir`.

    Only a local session may leave that setting out. It then gets a temporary folder, which is
    removed when Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="candlemill-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            checkpoint_dir = Path(temp_dir).as_uri()
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    base_dir = spark.conf.get(_RUN_FOLDER_SETTING, None) or _checkpoint_folder(spark)
    return f"{base_dir}/{prefix}-{uuid4().hex}"


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch paths under a new directory that is cleaned up on exit."""
    checkpoint_dir = _checkpoint_folder(spark)
    with FileSystem(spark, checkpoint_dir).staging_folder(checkpoint_dir) as run_dir:
        spark.conf.set(_RUN_FOLDER_SETTING, run_dir)
        try:
            yield
        finally:
            spark.conf.unset(_RUN_FOLDER_SETTING)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Cheaper than `materialize` for summaries."""
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Cheaper than `checkpoint` for large data or repeated reads."""
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
