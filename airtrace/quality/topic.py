"""Topic checks: message validity, completeness, latency and reconciliation with Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    map_filter,
    map_keys,
    posexplode,
    when,
)

from airtrace.dataset import Dataset
from airtrace.functions.clock import HOUR_S, broker_second, floor_to, is_plausible_time
from airtrace.operators.columns import with_columns_evaluated_once
from airtrace.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_lookup,
    join_null_safe,
    bloom_semi_join,
)
from airtrace.operators.messages import (
    decode_messages,
    message_fields,
    validate_messages,
)
from airtrace.operators.quantiles import percentile_rank, values_at_ranks
from airtrace.operators.sequences import with_predecessor
from airtrace.schemas import (
    OBSERVATION_COLUMNS,
    READING_KEY,
    RECORD,
    RECORD_KEY,
    WIRE_KEYS,
)
from airtrace.scratch import materialize, new_scratch_path
from airtrace.sources.layers import write_with_quarantine


def quarantine_messages(records: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the accepted and the quarantined messages under ``root`` and return both.

    Accepted messages are decoded. Quarantined ones keep their raw payload and include a reason.
    """
    is_valid = col("reason").isNull()
    checked = validate_messages(records).withColumn(
        "msg_value", when(~is_valid, col("msg_value"))
    )
    accepted, quarantined = write_with_quarantine(checked, is_valid, root)
    return (
        accepted.select(*RECORD_KEY, *OBSERVATION_COLUMNS),
        quarantined.select(*RECORD.names, "reason"),
    )


def profile_message_keys(records: DataFrame) -> DataFrame:
    """Return the message count, null count and first and last seen times per top-level JSON key."""
    key = col("json_key")
    null_keys = array_distinct(map_keys(map_filter("fields", lambda _, v: v.isNull())))
    # Deduplicate the keys, with null-valued keys first so that their position identifies them.
    keys = array_union("null_keys", map_keys("fields"))
    return (
        with_columns_evaluated_once(records, fields=message_fields())
        .withColumns({"sent_at": broker_second(), "null_keys": null_keys})
        .withColumn("null_count", array_size("null_keys"))
        .select("sent_at", "null_count", posexplode(keys).alias("position", "json_key"))
        .groupBy(key)
        .agg(
            key.isin(*WIRE_KEYS.values()).alias("in_schema"),
            count("*").alias("messages"),
            count_if(col("position") < col("null_count")).alias("null_values"),
            F.min("sent_at").alias("first_seen_at"),
            F.max("sent_at").alias("last_seen_at"),
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges, with the broker times before and after."""
    offsets = records.select(*RECORD_KEY, broker_second().alias("sent_at"))
    before = col("previous.msg_offset")
    after = col("msg_offset")
    return with_predecessor(
        offsets,
        ["msg_partition"],
        "msg_offset",
        ["sent_at"],
        keep=after > before + 1,
        block_bits=18,
    ).select(
        "msg_partition",
        (before + 1).alias("first_missing"),
        (after - 1).alias("last_missing"),
        (after - before - 1).alias("missing_count"),
        col("previous.sent_at").alias("before_at"),
        col("sent_at").alias("after_at"),
    )


def reconcile_with_bronze(
    records: DataFrame,
    bronze: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Count each partition's messages by status: unidentified, stored, conflicting or backlog.

    A message conflicts when Bronze has its aircraft and timestamp, but only with different values.
    Duplicates are aggregated before any shuffle, so a reading that was resent a million times is
    shuffled as one row.
    """
    messages = materialize(
        decode_messages(records, keep=RECORD_KEY)
        .groupBy("msg_partition", *OBSERVATION_COLUMNS)
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    candidates = bloom_semi_join(
        bronze, messages.select(*READING_KEY).dropna()
    ).distinct()
    bronze_rows = materialize(candidates).withColumn("has_row", lit(True))
    bronze_keys = bronze_rows.select(
        *READING_KEY, lit(True).alias("has_key")
    ).distinct()
    with_key_match = join_lookup(
        messages, bronze_keys, READING_KEY, "left", max_broadcast_bytes
    )
    status = (
        when(col("aircraft_id").isNull() | col("observed_at").isNull(), "unidentified")
        .when(col("has_row"), "stored")
        .when(col("has_key"), "conflicting")
        .otherwise("backlog")
    )
    return (
        join_null_safe(with_key_match, bronze_rows, OBSERVATION_COLUMNS, "left")
        .groupBy("msg_partition", status.alias("status"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
    )


def hourly_delays(records: DataFrame, late_threshold_s: int = 600) -> DataFrame:
    """Return exact percentiles of the delay from event time to broker time, per broker hour."""
    delay = col("delay_s")
    histogram = materialize(
        decode_messages(records, keep=["broker_ts"])
        .filter(is_plausible_time(col("observed_at")))
        .groupBy(
            floor_to(broker_second(), HOUR_S).alias("hour_start"),
            (broker_second() - col("observed_at")).alias("delay_s"),
        )
        .count()
    )
    totals = histogram.groupBy("hour_start").agg(
        F.sum("count").alias("messages"),
        F.sum(when(delay > late_threshold_s, col("count")).otherwise(0)).alias(
            "late_messages"
        ),
    )
    ranks = {
        "p50_delay_s": percentile_rank(50),
        "p99_delay_s": percentile_rank(99),
        "max_delay_s": percentile_rank(100),
    }
    return totals.join(
        values_at_ranks(histogram, ["hour_start"], "delay_s", ranks), "hour_start"
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid and invalid messages, and list the invalid ones with a reason."""
    records = Dataset(spark, data_dir).records()
    _, quarantined = quarantine_messages(records, new_scratch_path(spark, "messages"))
    payload_size = coalesce(length("msg_value"), lit(0)).cast("bigint")
    return quarantined.select(*RECORD_KEY, "reason", payload_size.alias("value_bytes"))


def message_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys on the topic, to detect producer schema drift."""
    return profile_message_keys(Dataset(spark, data_dir).records())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps in each partition, which may indicate lost messages."""
    return find_offset_gaps(Dataset(spark, data_dir).records())


def topic_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with Bronze and return message counts by partition and status."""
    dataset = Dataset(spark, data_dir)
    return reconcile_with_bronze(dataset.records(), dataset.bronze())


def ingest_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly event-to-broker delay, to help choose a threshold for late data."""
    return hourly_delays(Dataset(spark, data_dir).records())
