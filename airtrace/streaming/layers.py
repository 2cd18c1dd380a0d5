"""Cleaned layers that are updated incrementally from a stream instead of being rebuilt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtrace.dataset import Dataset
from airtrace.functions.clock import broker_second
from airtrace.operators.cleaning import deduplicate, filter_airborne
from airtrace.operators.messages import decode_messages
from airtrace.plans.incremental import IncrementalGold, merge_into_silver
from airtrace.schemas import BIGINT, OBSERVATION, RECORD_KEY, extend_schema
from airtrace.scratch import Materializer, new_scratch_path
from airtrace.sources.tables import PartitionedTable, by_day_of, reading_table
from airtrace.streaming.running import TableStream

UNTIMELY_READING = extend_schema(
    OBSERVATION, msg_partition=BIGINT, msg_offset=BIGINT, broker_at=BIGINT
)


class SilverStream(TableStream):
    """Merge observations into a Silver layer that always matches a full batch rebuild."""

    def __init__(self, spark: SparkSession, root: str, period: str = "day"):
        super().__init__(spark, root)
        self.table = reading_table(spark, f"{root}/silver", period)

    def apply(self, batch: DataFrame, materialize: Materializer) -> None:
        merge_into_silver(self.table, batch, materialize)


class GoldStream(TableStream):
    """Merge observations into a Gold layer that always matches a full batch rebuild."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.layers = IncrementalGold(spark, root)
        self.table = self.layers.gold

    def apply(self, batch: DataFrame, materialize: Materializer) -> None:
        self.layers.update(batch, materialize)


class TimelyStream(TableStream):
    """Load broker records into an append-only table of clean readings for low-latency consumers.

    The first on-time reading per aircraft and second is final. Readings whose event time differs
    from their broker time by more than ``max_delay_s`` go to a side table. Deduplication uses the
    stored keys, because broker times can go backwards by days, making a watermark unreliable.
    """

    def __init__(self, spark: SparkSession, root: str, max_delay_s: int = 600):
        super().__init__(spark, root)
        self.max_delay_s = max_delay_s
        self.table = reading_table(spark, f"{root}/timely")
        self.untimely = PartitionedTable(
            spark,
            f"{root}/untimely",
            UNTIMELY_READING,
            UNTIMELY_READING.names,
            by_day_of("broker_at"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = stream.withColumn("broker_at", broker_second())
        return filter_airborne(
            decode_messages(records, keep=[*RECORD_KEY, "broker_at"])
        )

    def apply(self, batch: DataFrame, materialize: Materializer) -> None:
        readings = materialize(batch)
        broker_at = col("broker_at")
        is_on_time = col("observed_at").isNotNull() & col("observed_at").between(
            broker_at - self.max_delay_s, broker_at + self.max_delay_s
        )
        self.table.append_new(deduplicate(readings.filter(is_on_time)))
        self.untimely.append_new(readings.filter(~is_on_time))


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's messages directly into Silver, without Bronze or a rebuild."""
    observations = decode_messages(Dataset(spark, data_dir).record_stream())
    return SilverStream(spark, new_scratch_path(spark, "stream")).drain(observations)


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into Gold, updating only the aircraft in each micro-batch."""
    observations = Dataset(spark, data_dir).bronze_stream()
    return GoldStream(spark, new_scratch_path(spark, "stream")).drain(observations)


def stream_dedup_with_late_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an append-only table of clean, on-time readings."""
    records = Dataset(spark, data_dir).record_stream()
    return TimelyStream(spark, new_scratch_path(spark, "stream")).drain(records)
