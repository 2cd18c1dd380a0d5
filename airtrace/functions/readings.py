"""Data quality predicates on the observation columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from airtrace.functions.clock import is_plausible_time
from airtrace.functions.logic import all_of, is_finite, is_present
from airtrace.schemas import MEASURES

# No aircraft in the feed flies higher or faster than this.
MAX_ALTITUDE_M = 20_000.0
MAX_SPEED_MS = 600.0

# Maximum position error that noise and clock skew can cause in a valid reading.
POSITION_TOLERANCE_M = 1_000.0


def is_complete() -> Column:
    """Check that position, altitude and speed are all present. Never returns null."""
    return all_of(is_present(col(name)) for name in MEASURES)


def is_airborne(min_altitude_m: float = 0.0, min_speed_ms: float = 0.0) -> Column:
    """Check that altitude and speed strictly exceed their minimums. Assumes a complete reading."""
    return (col("altitude_m") > min_altitude_m) & (col("speed_ms") > min_speed_ms)


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return col("lat").between(-90.0, 90.0) & col("lon").between(-180.0, 180.0)


def has_valid_key() -> Column:
    """Check that the reading has a non-null aircraft ID and a plausible timestamp."""
    return col("aircraft_id").isNotNull() & is_plausible_time(col("observed_at"))


def is_flight_point() -> Column:
    """Check that the reading is airborne, with a valid key, valid coordinates and finite values."""
    finite = is_finite(col("altitude_m")) & is_finite(col("speed_ms"))
    return has_valid_key() & has_valid_coordinates() & is_airborne() & finite


def max_plausible_distance_m(a: Column, b: Column) -> Column:
    """Return the maximum plausible distance between two reading structs of the same aircraft.

    Based on the higher of the two speeds, with a wide margin. Null if either reading is null.
    """
    speed = least(greatest(a["speed_ms"], b["speed_ms"]) * 1.5, lit(MAX_SPEED_MS))
    return speed * F.abs(b["observed_at"] - a["observed_at"]) + POSITION_TOLERANCE_M
