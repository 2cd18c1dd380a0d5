"""End-to-end pipeline from landed responses to the serving table."""

from pyspark.sql import DataFrame, SparkSession

from airtrace.dataset import Dataset
from airtrace.plans.refresh import CleaningCounts, Lake, refresh
from airtrace.scratch import new_scratch_path
from airtrace.sources.serving import ServingTable
from airtrace.sources.tables import track_table
from airtrace.sources.topics import FolderTopic, Topic
from airtrace.streaming.ingest import run_producer_and_consumer


def serve_feed(
    spark: SparkSession,
    snapshots_path: str,
    topic: Topic,
    lake: Lake,
    checkpoint_root: str,
    serving_table: ServingTable | None,
) -> CleaningCounts:
    """Ingest responses landed since the last run into Bronze, then rebuild downstream layers."""
    run_producer_and_consumer(
        spark, snapshots_path, topic, lake.bronze, checkpoint_root
    )
    return refresh(spark, lake, serving_table)


def feed_to_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landed responses and return the dashboard's serving table."""
    root = new_scratch_path(spark, "lake")
    serving_table = track_table(spark, f"{root}/serving")
    serve_feed(
        spark,
        Dataset(spark, data_dir).snapshots_path,
        FolderTopic(f"{root}/topic"),
        Lake.under(root),
        f"{root}/checkpoints",
        serving_table,
    )
    return serving_table.read()
