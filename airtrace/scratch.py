"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from airtrace import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path inside the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that unset; it gets a temporary folder for the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = f"file://{_local_root().name}"
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size
    statistics. The files are not deleted because a lazily evaluated result may still need them.
    """
    spark = rows.sparkSession
    return _write_and_read_back(spark, rows, new_scratch_path(spark, "table"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    temp_dir = new_scratch_path(spark, "temporary")
    try:
        yield lambda rows: _write_and_read_back(
            spark, rows, f"{temp_dir}/{uuid.uuid4().hex}"
        )
    finally:
        fs, hadoop_path = files.resolve(spark, temp_dir)
        fs.delete(hadoop_path, True)


def materialize_and_count(
    materializer: Materializer, rows: DataFrame
) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count, which comes from the Parquet footers."""
    materialized = materializer(rows)
    return materialized, materialized.count()


def _write_and_read_back(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="airtrace-", ignore_cleanup_errors=True)
