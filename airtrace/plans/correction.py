"""Build a Gold layer corrected for sensor and transponder errors.

Silver only filters rows. This job quarantines its out-of-range readings, imputes unknown
callsigns, repairs altimeter spikes, and aggregates the result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from airtrace import files
from airtrace.dataset import Dataset
from airtrace.operators.summary import summarize_tracks
from airtrace.plans.refresh import rebuild_silver
from airtrace.quality.sensors import (
    repair_altitudes,
    validate_ranges,
    with_callsign_source,
)
from airtrace.schemas import OBSERVATION, OBSERVATION_COLUMNS
from airtrace.scratch import new_scratch_path
from airtrace.sources.layers import read_layer, replace_layer

# Many transponders still use this factory-default address.
FACTORY_ADDRESS = "000000"


@dataclass(frozen=True)
class CorrectedLayers:
    """Output paths for the job. ``checked`` holds the accepted and quarantined tables."""

    checked: str
    readings: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "CorrectedLayers":
        """Build the layer paths as subdirectories of ``root``."""
        return cls(f"{root}/checked", f"{root}/readings", f"{root}/gold")


def correct_readings(valid: DataFrame) -> DataFrame:
    """Impute callsigns, then repair altitude spikes, adding a flag for each correction.

    Readings with the factory-default address are left unchanged, because adjacent readings may
    come from different aircraft.
    """
    is_shared = col("aircraft_id") == FACTORY_ADDRESS
    filled = with_callsign_source(valid.filter(~is_shared)).withColumns(
        {
            "callsign": coalesce("source.callsign", "callsign"),
            "callsign_filled": col("source").isNotNull(),
        }
    )
    repaired = repair_altitudes(filled.drop("source")).select(
        *OBSERVATION_COLUMNS,
        "callsign_filled",
        col("spike_altitude_m").isNotNull().alias("altitude_repaired"),
    )
    return repaired.union(
        valid.filter(is_shared).select(*OBSERVATION_COLUMNS, *[lit(False)] * 2)
    )


def rebuild_corrected(
    spark: SparkSession, silver_path: str, layers: CorrectedLayers
) -> DataFrame:
    """Rebuild the three output layers from Silver and return Gold as read back from storage."""
    for output_path in (layers.checked, layers.readings, layers.gold):
        files.require_disjoint_paths(spark, silver_path, output_path)
    valid, _ = validate_ranges(
        read_layer(spark, silver_path, OBSERVATION), layers.checked
    )
    tracks = summarize_tracks(
        replace_layer(correct_readings(valid), layers.readings),
        count_if("callsign_filled").alias("filled_callsigns"),
        count_if("altitude_repaired").alias("repaired_altitudes"),
    )
    return replace_layer(tracks, layers.gold)


def sensor_corrected_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each track after validation and repair, including counts of corrected readings."""
    root = new_scratch_path(spark, "corrected")
    rebuild_silver(spark, Dataset(spark, data_dir).bronze_path, f"{root}/silver")
    return rebuild_corrected(spark, f"{root}/silver", CorrectedLayers.under(root))
