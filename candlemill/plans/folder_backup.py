"""Byte-for-byte backup and restore of any folder.

A backup is a folder of three Parquet tables: `chunks` holds the bytes, `manifest` each file's size
and CRC-32 as they were read from the source, and `totals` the number of files and bytes.
"""

import logging
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.filesystem import FileSystem
from candlemill.functions.checksums import combined_crc32
from candlemill.functions.prices import total
from candlemill.plans.backup import SNAPSHOT_NAME, SnapshotError
from candlemill.sources.folders import Folder

log = logging.getLogger(__name__)

# Keep row groups small, because a reader loads all of a row group's chunks into memory.
_CHUNK_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}


def backup_folder(
    spark: SparkSession, source: str, backup_root: str, taken_at: datetime
) -> str:
    """Copy every file under `source` into a new compressed backup, and return its path.

    The backup is staged and moved to its final path only when complete. A failure leaves no
    partial output, and an existing backup is never modified.
    """
    folder = Folder(spark, source)
    filesystem = FileSystem(spark, backup_root)
    backup_path = f"{backup_root}/{taken_at.strftime(SNAPSHOT_NAME)}"
    if not folder.exists():
        raise FileNotFoundError(source)
    if filesystem.exists(backup_path):
        raise FileExistsError(backup_path)

    chunks = _with_crc(folder.read())
    with filesystem.staging_folder(backup_root) as staging:
        chunks.write.options(**_CHUNK_OPTIONS).parquet(f"{staging}/chunks")
        _aggregate_file_checksums(
            spark.read.parquet(f"{staging}/chunks")
        ).write.parquet(f"{staging}/manifest")
        _summarise_manifest(spark.read.parquet(f"{staging}/manifest")).write.parquet(
            f"{staging}/totals"
        )
        filesystem.move(staging, backup_path)
    log.info("wrote %s, %.2f MiB", backup_path, filesystem.size(backup_path) / 2**20)
    return backup_path


def restore_folder(spark: SparkSession, backup_path: str, target: str) -> None:
    """Verify the entire backup, then restore it to `target`, which must be missing or empty."""
    try:
        chunks, manifest, totals = (
            spark.read.parquet(f"{backup_path}/{name}")
            for name in ("chunks", "manifest", "totals")
        )
        expected_and_actual = manifest.unionByName(
            _aggregate_file_checksums(_with_crc(chunks))
        )
        mismatches = (
            expected_and_actual.groupBy(*manifest.columns)
            .count()
            .filter(F.col("count") != 2)
        )
        is_valid = (
            mismatches.isEmpty()
            and _summarise_manifest(manifest).collect() == totals.collect()
        )
    except (PySparkException, Py4JJavaError) as error:
        raise SnapshotError(f"{backup_path} is incomplete or cannot be read") from error
    if not is_valid:
        raise SnapshotError(f"{backup_path} disagrees with its manifest")
    Folder(spark, target).create(chunks.select("path", "position", "data"))


def compute_folder_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path`, `size_bytes` and CRC-32 `checksum` of every file under `folder`."""
    return _aggregate_file_checksums(_with_crc(Folder(spark, folder).read()))


def _with_crc(chunks: DataFrame) -> DataFrame:
    return chunks.withColumns({"length": F.length("data"), "crc": F.crc32("data")})


def _aggregate_file_checksums(chunks: DataFrame) -> DataFrame:
    bytes_after = F.col("size") - F.col("position") - F.col("length")
    checksum = combined_crc32(F.col("crc"), bytes_after).alias("checksum")
    return chunks.groupBy("path").agg(F.sum("length").alias("size_bytes"), checksum)


def _summarise_manifest(manifest: DataFrame) -> DataFrame:
    return manifest.agg(
        F.count("*").alias("files"), total("size_bytes").alias("size_bytes")
    )
