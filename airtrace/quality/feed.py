"""Feed poll outcomes, and validation of the cleaning rule against the feed's on-ground flag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from airtrace.dataset import Dataset
from airtrace.functions.readings import is_airborne, is_complete
from airtrace.operators.feed import poll_outcomes, to_flagged_observations


def compare_with_ground_flag(observations: DataFrame) -> DataFrame:
    """Count states and distinct aircraft by cleaning classification and on-ground flag."""
    classification = when(~is_complete(), "incomplete").when(is_airborne(), "airborne")
    feed_flag = when(col("on_ground"), "ground").when(~col("on_ground"), "air")
    count = col("state_count")
    return (
        observations.groupBy(
            classification.otherwise("grounded").alias("verdict"),
            feed_flag.otherwise("unknown").alias("feed_flag"),
        )
        .agg(
            F.count("*").alias("state_count"),
            count_distinct("aircraft_id").alias("aircraft"),
        )
        .withColumn(
            "verdict_share", count / F.sum(count).over(Window.partitionBy("verdict"))
        )
    )


def snapshot_poll_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed response was published, with the reason if it was not."""
    return poll_outcomes(Dataset(spark, data_dir).snapshots())


def ground_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate cleaning results against the feed's flag, to measure misclassification."""
    return compare_with_ground_flag(
        to_flagged_observations(Dataset(spark, data_dir).snapshots())
    )
