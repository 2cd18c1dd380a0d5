"""Schemas and keys of the tables shared between jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``base`` with the given columns appended."""
    return StructType([*base, *schema(**columns)])


# One raw response ingested from the position feed.
SNAPSHOT = schema(
    snapshot_id=BIGINT, fetched_at=BIGINT, http_status=INT, payload=STRING
)

# One broker record. Its value is a UTF-8 JSON object with the keys in WIRE_KEYS.
RECORD = schema(
    msg_partition=BIGINT,
    msg_offset=BIGINT,
    broker_ts=TimestampType(),
    msg_value=BinaryType(),
)
RECORD_KEY = ("msg_partition", "msg_offset")

# One aircraft reading, as stored in Bronze and Silver. Timestamps are epoch seconds.
OBSERVATION = schema(
    aircraft_id=STRING,
    callsign=STRING,
    country=STRING,
    lon=DOUBLE,
    lat=DOUBLE,
    altitude_m=DOUBLE,
    speed_ms=DOUBLE,
    observed_at=BIGINT,
)
DATED_OBSERVATION = extend_schema(OBSERVATION, utc_date=DATE)
OBSERVATION_COLUMNS = tuple(OBSERVATION.names)
READING_KEY = ("aircraft_id", "observed_at")
MEASURES = ("lon", "lat", "altitude_m", "speed_ms")

# Maps each observation column to its JSON key in topic messages.
WIRE_KEYS = {
    "aircraft_id": "id_vuelo",
    "callsign": "callsign",
    "country": "pais",
    "lon": "longitud",
    "lat": "latitud",
    "altitude_m": "altitud",
    "speed_ms": "velocidad",
    "observed_at": "timestamp",
}

# Placeholder that producers send when the feed has no callsign.
UNKNOWN_CALLSIGN = "Desconocido"

# One row per aircraft, callsign and country, as stored in Gold and the serving table.
TRACK = schema(
    aircraft_id=STRING,
    callsign=STRING,
    country=STRING,
    max_altitude_m=DOUBLE,
    avg_speed_ms=DOUBLE,
    sightings=BIGINT,
    last_seen_at=BIGINT,
    last_lat=DOUBLE,
    last_lon=DOUBLE,
)
TRACK_KEY = ("aircraft_id", "callsign", "country")

# Identifies a flight path over time. Country is not part of the key.
PATH_KEY = ("aircraft_id", "callsign")

# A monitored region's bounding box. It crosses the antimeridian when lon_min exceeds lon_max.
REGION = schema(
    region_id=BIGINT,
    region_name=STRING,
    lat_min=DOUBLE,
    lat_max=DOUBLE,
    lon_min=DOUBLE,
    lon_max=DOUBLE,
)
