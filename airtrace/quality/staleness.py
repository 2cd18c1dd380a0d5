"""Drift detection between Gold and the dashboard's serving table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, equal_null, lit, when

from airtrace.dataset import Dataset
from airtrace.schemas import TRACK, TRACK_KEY


def compare_with_served(gold: DataFrame, served: DataFrame) -> DataFrame:
    """Return the tracks an export would add, remove or change, with the columns that differ."""

    def get_value_pair(name: str) -> tuple[Column, Column]:
        in_gold, value = col("in_gold"), col(name)
        return F.max(when(in_gold, value)), F.max(when(~in_gold, value))

    measures = [name for name in TRACK.names if name not in TRACK_KEY]
    diff_cols = concat_ws(
        ",", *(when(~equal_null(*get_value_pair(c)), c) for c in measures)
    )
    in_both = count("*") > 1
    change = (
        when(in_both, "changed").when(bool_or("in_gold"), "added").otherwise("removed")
    )
    gold_seen_at, served_seen_at = get_value_pair("last_seen_at")
    return (
        gold.withColumn("in_gold", lit(True))
        .unionByName(served.withColumn("in_gold", lit(False)))
        .groupBy(*TRACK_KEY)
        .agg(
            change.alias("change"),
            when(in_both, diff_cols).alias("changed_columns"),
            gold_seen_at.alias("gold_last_seen_at"),
            served_seen_at.alias("served_last_seen_at"),
        )
        .filter(~col("changed_columns").eqNullSafe(""))
    )


def serving_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what exporting Gold would change in the serving table, without writing anything."""
    dataset = Dataset(spark, data_dir)
    return compare_with_served(dataset.gold(), dataset.served_tracks())
