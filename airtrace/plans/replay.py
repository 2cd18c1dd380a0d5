"""Incident recovery by replaying the topic from a point in time."""

import logging
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from airtrace.dataset import Dataset
from airtrace.operators.joins import join_lookup
from airtrace.operators.messages import decode_messages
from airtrace.schemas import RECORD_KEY
from airtrace.scratch import materialize, new_scratch_path
from airtrace.sources.layers import read_layer

log = logging.getLogger(__name__)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class ReplayResult(NamedTuple):
    """The start offset of each partition and the decoded rows written by the replay."""

    start_offsets: DataFrame
    rows: DataFrame


def get_latest_broker_time(records: DataFrame) -> datetime:
    """Return the maximum ``broker_ts``, or the Unix epoch if the topic is empty."""
    micros = records.agg(unix_micros(F.max("broker_ts"))).first()[0]
    return _EPOCH + timedelta(microseconds=micros or 0)


def offsets_for_time(records: DataFrame, start_time: datetime) -> DataFrame:
    """Return each partition's ``start_offset``: its lowest with ``broker_ts >= start_time``."""
    recent = records.filter(col("broker_ts") >= lit(start_time))
    return recent.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("start_offset")
    )


def replay_from(
    records: DataFrame, start_time: datetime, target_path: str
) -> ReplayResult:
    """Decode each partition from ``start_time`` into ``target_path``, which must not exist yet.

    As with a consumer seek, all later offsets are included, even those with earlier timestamps.
    """
    offsets = materialize(offsets_for_time(records, start_time))
    for partition, offset in offsets.orderBy("msg_partition").collect():
        log.info("Replaying partition %s from offset %s", partition, offset)
    with_offsets = join_lookup(records, offsets, ["msg_partition"])
    replay_records = with_offsets.filter(col("msg_offset") >= col("start_offset"))
    decoded = decode_messages(replay_records, keep=RECORD_KEY)
    decoded.write.mode("errorifexists").parquet(target_path)
    return ReplayResult(
        offsets, read_layer(records.sparkSession, target_path, decoded.schema)
    )


def topic_replay_from_time(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(days=1)
) -> DataFrame:
    """Replay the topic's latest ``lookback`` period into a separate directory for recovery."""
    records = Dataset(spark, data_dir).records()
    start_time = get_latest_broker_time(records) - lookback
    return replay_from(records, start_time, new_scratch_path(spark, "replay")).rows
