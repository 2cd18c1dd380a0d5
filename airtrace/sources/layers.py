"""Reading and writing Parquet layers."""

import secrets

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from airtrace import files
from airtrace.sources.journal import Journal
from airtrace.sources.revisions import read_revisions, apply_revisions

# Cap the micro-batch size so that a failure during a large backlog loses little progress.
_BYTES_PER_BATCH = 256 * 2**30


class MissingLayerError(FileNotFoundError):
    """Raised when a required layer is missing or incomplete."""


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a layer with an explicit schema, so that empty layers are also readable.

    Raises ``MissingLayerError`` if the layer is missing, or if a failed rebuild or update left it
    empty or partially written: treating that as valid input would wipe out downstream tables.
    Revisions written by merges are applied on read.
    """
    if not files.exists(spark, path):
        raise MissingLayerError(f"No layer at {path}")
    layer = spark.read.schema(schema).parquet(path).select(*schema.names)
    committed = any(
        files.exists(spark, f"{path}/{marker}")
        for marker in ("_SUCCESS", "_spark_metadata")
    )
    if not committed and (
        files.exists(spark, f"{path}/_temporary") or not layer.inputFiles()
    ):
        raise MissingLayerError(f"The layer at {path} was never completely written")
    if Journal(spark, path).unfinished():
        raise MissingLayerError(
            f"A change to the layer at {path} is unfinished; run it again"
        )
    return apply_revisions(layer, read_revisions(spark, path, schema))


def stream_layer(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream, starting from the beginning."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob matching only this file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    return reader.parquet(path).select(*schema.names)


def replace_layer(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an entire layer and read it back."""
    df.write.mode("overwrite").parquet(path)
    return read_layer(df.sparkSession, path, df.schema)


def write_with_quarantine(
    df: DataFrame, is_valid: Column, root: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted and quarantined tables in a single write, then read both back.

    The tables are the ``outcome=accepted`` and ``outcome=quarantined`` partitions under ``root``.
    """
    classified = df.withColumn(
        "outcome", when(is_valid, "accepted").otherwise("quarantined")
    )
    writer = classified.write.option("partitionOverwriteMode", "static")
    writer.parquet(root, mode="overwrite", partitionBy="outcome")
    stored = read_layer(df.sparkSession, root, classified.schema)
    is_accepted = col("outcome") == "accepted"
    return stored.filter(is_accepted).drop("outcome"), stored.filter(~is_accepted).drop(
        "outcome"
    )


def appending(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to append without committing orphaned output from a killed job.

    Hadoop commits every completed task it finds under the job's attempt ID, and Spark uses the
    same ID for all jobs. A random ID isolates this write.
    """
    attempt_id = secrets.randbelow(2**31 - 1) + 1
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def partitioned_writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    """Return a writer that overwrites the whole table, partitioned by ``partition_col``.

    Rebalancing writes a small partition as one file and spreads a skewed one over many tasks.
    """
    writer = df.hint("rebalance", partition_col).write.partitionBy(partition_col)
    return writer.mode("overwrite").option("partitionOverwriteMode", "static")
