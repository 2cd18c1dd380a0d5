"""Test data builders. All aircraft, messages and malformed payloads here are synthetic."""

import json
import math
import random
from collections import namedtuple
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from airtrace.schemas import OBSERVATION, RECORD, REGION, SNAPSHOT, TRACK

MIDNIGHT = 1_740_787_200
DAY = 86_400
METRES_PER_DEGREE = 6_371_000 * math.pi / 180
NAN, INF = math.nan, math.inf

JSON_KEYS = (
    "id_vuelo callsign pais longitud latitud altitud velocidad timestamp".split()
)

Reading = namedtuple(
    "Reading",
    OBSERVATION.names,
    defaults=("abc123", "AAA1", "Chile", -70.0, -33.0, 1e3, 100.0, 0),
)


def at(seconds, **fields):
    """Build a valid reading observed ``seconds`` after ``MIDNIGHT``, with optional overrides."""
    return Reading(observed_at=MIDNIGHT + seconds, **fields)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in rows], to_arrow_schema(schema)
    )


def make_df(spark, rows, schema=OBSERVATION):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write(path, rows, schema=OBSERVATION):
    """Write rows as one Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_dataset(data_dir, bronze=(), records=(), snapshots=(), served=(), regions=()):
    write(data_dir / "bronze_observations.parquet", bronze)
    write(data_dir / "topic_messages.parquet", records, RECORD)
    write(data_dir / "feed_snapshots.parquet", snapshots, SNAPSHOT)
    write(data_dir / "served_tracks.parquet", served, TRACK)
    write(data_dir / "region_boxes.parquet", regions, REGION)
    return str(data_dir)


def message(reading):
    return json.dumps(dict(zip(JSON_KEYS, reading))).encode()


def make_record(offset, value, broker_at=MIDNIGHT, partition=0):
    return partition, offset, datetime.fromtimestamp(broker_at, UTC), value


def make_state_vector(reading, on_ground=False):
    aircraft_id, callsign, country, lon, lat, altitude, speed, time = reading
    return [
        aircraft_id,
        callsign,
        country,
        time,
        time,
        lon,
        lat,
        altitude,
        on_ground,
        speed,
        90.0,
    ]


def distance_m(lat_a, lon_a, lat_b, lon_b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (lat_a, lon_a, lat_b, lon_b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    half_chord = math.sqrt(
        sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    )
    return 2 * 6_371_000 * math.asin(min(half_chord, 1))


def make_flight(
    start, count, heading=90.0, step_s=30, turn=lambda n: 0.0, climb_ms=0.0
):
    """Simulate constant-speed readings from ``start``. ``turn`` returns degrees turned per step."""
    readings = [start]
    for step in range(1, count):
        previous = readings[-1]
        heading += turn(step)
        step_deg = previous.speed_ms * step_s / METRES_PER_DEGREE
        dlon = (
            step_deg
            * math.sin(math.radians(heading))
            / math.cos(math.radians(previous.lat))
        )
        readings.append(
            previous._replace(
                lon=(previous.lon + dlon + 180) % 360 - 180,
                lat=previous.lat + step_deg * math.cos(math.radians(heading)),
                altitude_m=previous.altitude_m + climb_ms * step_s,
                observed_at=previous.observed_at + step_s,
            )
        )
    return readings


def edge_case_readings():
    """Return shuffled readings at and around every threshold, many of them spanning midnight."""
    rng = random.Random(7)
    rows = [
        *_random_walk_readings(rng),
        *_close_encounter_readings(),
        *_ground_readings(),
        *_anomalous_readings(),
    ]

    # One leg, one phase, one frozen position and one visit, each lasting more than two days.
    rows += [
        at(-9_000 + 1_800 * n, aircraft_id="10a6e0", altitude_m=7e3) for n in range(125)
    ]
    # Circling flights sampled every 1 s and every 30 s, and climbs across the antimeridian.
    rows += make_flight(
        at(-700, aircraft_id="c1c1e0"), 1_400, step_s=1, turn=lambda n: 1.1 * (n < 900)
    )
    rows += make_flight(
        at(DAY - 450, aircraft_id="c1c1e1", callsign=None), 60, turn=lambda n: 37.0
    )
    rows += make_flight(
        at(-305, aircraft_id="da7e11", lon=179.8, lat=5.0), 30, climb_ms=2.5
    )
    rows += make_flight(
        at(-200, aircraft_id="da7e12", lon=-179.9, lat=5.0), 30, 270, climb_ms=2.75
    )

    for row in rng.sample(rows, 150):
        override = rng.choice(
            [
                {},
                {"altitude_m": 9e3},
                {"speed_ms": 99.0},
                {"callsign": "A"},
                {"country": "Ax"},
            ]
        )
        rows.append(row._replace(**override))
    rng.shuffle(rows)
    return rows


def _random_walk_readings(rng):
    gaps = [1, 15, 30, 30, 30, 60, 60, 90, 91, 120, 300, 301, 600, 601, 1_800, 1_801]
    aircraft_ids = ["000000", "abcdef", "ABCDEF", "", "\uff5e", "\U0001f6e9"]
    for i, aircraft_id in enumerate(aircraft_ids):
        row = Reading(aircraft_id, lon=178.5, lat=4.0, altitude_m=5_000.0)
        for day in (0, 1, 2 + i, 9 + i):
            time = MIDNIGHT + day * DAY - 4_500
            for _ in range(28):
                time += rng.choice(gaps)
                is_moving = rng.random() < 0.6
                callsigns = ["AAA1", "aaa1", "Desconocido", "", None, f"OWN{i}"]
                row = row._replace(
                    callsign=(
                        rng.choice(callsigns) if rng.random() < 0.2 else row.callsign
                    ),
                    country=rng.choice(["Perú", "Perú", "Peru\u0301", "Perú ", None]),
                    lon=(row.lon + is_moving * rng.choice([-0.25, 0.03125, 0.5]) + 180)
                    % 360
                    - 180,
                    lat=row.lat + is_moving * rng.choice([-0.25, 0.0, 0.25]),
                    altitude_m=rng.choice(
                        [4_925.0, 5_000.0, 5_000.0, 5_075.0, 6_000.0, 6_001.0]
                    ),
                    speed_ms=rng.choice([0.0, 80.25, 80.25, 120.5, 240.0, 240.0]),
                    observed_at=time,
                )
                yield row


def _close_encounter_readings():
    positions = [
        (89.99, 0.0),
        (89.99, 180.0),
        (90.0, 45.0),
        (0.0, 179.99),
        (0.0, -179.99),
    ]
    positions += [(0.0, 180.0), (0.0449, 180.0), (0.045, -180.0)]
    for i, (lat, lon) in enumerate(positions):
        for seconds, altitude in [(-8, 1_000.0), (7, 1_299.0), (8, 1_300.0)]:
            yield at(
                seconds, aircraft_id=f"eee00{i}", lat=lat, lon=lon, altitude_m=altitude
            )


def _ground_readings():
    cells = [(n, n) for n in range(-4, 5)] + [(10, 3), (11, 2), (12, 3), (14, 3)]
    cells += [(0, 180 * 128), (0, -180 * 128), (1, -180 * 128)]
    for i, (y, x) in enumerate(cells):
        for j in range(2 if (y, x) == (2, 2) else 3):
            position = {"lat": y / 128, "lon": x / 128}
            yield at(i * 10 + j, aircraft_id=f"6d000{j}", altitude_m=0.0, **position)


def _anomalous_readings():
    yield from [Reading(*[None] * 8)] * 3
    edge_values = {
        "aircraft_id": [None, "abc123\n", "abc12"],
        "callsign": [None, "", " ", 'say "hi", \\ twice\n', "X" * 3_000],
        "country": [None, "", "\U0001f6e9", "\uff5e"],
        "lon": [None, NAN, INF, 180.0, -180.0, 180.5, 0.0, -0.0, -85.0, -65.0],
        "lat": [None, NAN, -INF, 90.0, -90.0, 95.0, 13.0],
        "altitude_m": [None, NAN, INF, 0.0, -0.0, -30.0, 20_000.0, 20_000.5, 38_000.0],
        "speed_ms": [None, NAN, INF, 0.0, 1.005, 600.0, 600.25],
        "observed_at": [
            None,
            -1,
            0,
            299,
            4_102_444_800,
            2**63 - 1,
            2**63 - 2,
            -(2**62),
        ],
    }
    overrides = [
        {name: value} for name, values in edge_values.items() for value in values
    ]
    for i, override in enumerate(overrides):
        row = at(3 * DAY + 40 * i, aircraft_id=f"0dd{i:03x}", callsign=f"ODD{i % 9}")
        yield from [row._replace(**override)] * 2
    yield from [
        Reading(None, observed_at=None),
        Reading(None, "BBB2", observed_at=None),
    ]


# Synthetic payloads that are deliberately corrupt or unusual.
INVALID_MESSAGES = {
    None: "empty",
    b"": "empty",
    b"  ": "malformed",
    b"null": "malformed",
    b"upstream timed out": "malformed",
    b"\x1f\x8b\x08\xff": "malformed",
    b'{"id_vuelo": "\xff"}': "malformed",
    b'[{"id_vuelo": "abc123"}]': "malformed",
    b'{"id_vuelo": "abc123", "altitud": "high", "velocidad": 2': "malformed",
    b'{"id_vuelo": "abc123", "altitud": "1.5", "velocidad": 2}': "mistyped",
    b'{"id_vuelo": "abc123", "altitud": "", "latitud": NaN}': "mistyped",
    b'{"longitud": {"timestamp": 7}, "latitud": true, "timestamp": 5}': "mistyped",
    b'{"id_vuelo": "abc123", "timestamp": 7.5}': "mistyped",
    b'{"id_vuelo": "abc123", "timestamp": 9223372036854775808}': "mistyped",
}
UNUSUAL_MESSAGES = [
    b"{}",
    b'{"callsign": 9583,\n "ALTITUD": 5, "a.b": null, "": 1, "_broken": "no"}',
    '{"origen": {"pais": "nested"}, "pais": "Perú", "velocidad": 3}'.encode(),
]
EDGE_CASE_PAYLOADS = {
    None: "unreadable",
    "": "unreadable",
    "<html>no upstream</html>": "unreadable",
    '{"states": [["abc123"], ["abc': "unreadable",
    '[{"states": [["abc123"]]}]': "unreadable",
    '{"states": "none"}': "unreadable",
    '{"states": [["abc123"], 3]}': "unreadable",
    '{"states": [["abc123"], null]}': "unreadable",
    '{"states": [["abc123"]]}<html>502</html>': "unreadable",
    '{"states": [["abc123"]]}{"states": [["a': "unreadable",
    '{"states": [["abc123"]]}, {}': "unreadable",
    '{"states": [["abc123"]]}]}': "unreadable",
    "{'states': [['abc123']]}": "unreadable",
    "null": "unreadable",
    "{}": "clear_sky",
    '{"states": null}': "clear_sky",
    '{"states": []}': "clear_sky",
    '{"States": [["abc123"]]}': "clear_sky",
    '{"states": [[], ["abc123"]]}': "published",
    ' {"states": [["abc123", "A", ", true", {"a": 1, "a": 2}, 2, 3, 4, 5, true]]}\n': "published",
    '{"states": [["abc123", "A", "B", 1, 2, true, [1], "ground", "true", "3D"]]}': "published",
}
REGIONS = [
    (1, "globe", -90.0, 90.0, -180.0, 180.0),
    (2, "across 180", 3.5, 5.0, 179.0, -179.5),
    (3, "all but a sliver", -40.0, 40.0, 179.5, 179.25),
    (4, "no width", -50.0, 50.0, -70.0, -70.0),
    (5, "upside down", 10.0, -40.0, -180.0, 180.0),
    (6, "twin", -33.05, -33.0, -70.0, -69.96),
    (7, "twin", -33.05, -33.0, -70.0, -69.96),
    (8, "beyond the map", 89.995, 1e300, -1e300, 400.0),
    (9, "quiet", 60.0, 61.0, 10.0, 11.0),
]


def edge_case_records(readings):
    """Build duplicate, corrected, new and malformed records, with offset gaps and clock skew."""
    rng = random.Random(8)
    overrides = [
        {},
        {},
        {"altitude_m": 9_500.0, "callsign": "NEW1"},
        {"altitude_m": 1.0},
    ]
    overrides += [{"lat": None}, {"aircraft_id": "fee000"}]
    sparse = [row for row in readings if row.aircraft_id != "c1c1e0"]
    published = [
        row._replace(**rng.choice(overrides))
        for row in sparse + rng.sample(sparse, 200)
    ]
    messages = [(message(row), row.observed_at) for row in published]
    messages += [(value, None) for value in [*INVALID_MESSAGES, *UNUSUAL_MESSAGES] * 2]
    rng.shuffle(messages)
    offsets, records = [0, 2**18 - 40, 2**40], []
    for value, time in messages:
        partition = rng.choice([0, 1, 1, 2])
        offsets[partition] += rng.choice([1] * 60 + [2, 7, 2**20])
        base_time = time if time and 10**9 < time < 2 * 10**9 else MIDNIGHT
        delay = rng.choice([0, 0.5, 2, 2, 600, 600.9, 601, -600, -600.5, 3 * DAY])
        records.append(
            make_record(offsets[partition], value, base_time + delay, partition)
        )
    return records


def edge_case_snapshots(readings):
    rng = random.Random(9)
    paddings = ["{}", "{}  ", "\t{}\u00a0", "\x1c{}\u2003\n", " \u3000", "{} x\u200b"]
    responses = [(200, payload) for payload in EDGE_CASE_PAYLOADS]
    for status in [200] * 25 + [401, 503, None]:
        states = [
            make_state_vector(
                row._replace(
                    callsign=row.callsign and rng.choice(paddings).format(row.callsign)
                ),
                rng.choice([True, False, False, None]),
            )
            for row in rng.sample(readings, 12)
            + rng.sample(list(_anomalous_readings()), 6)
        ]
        responses.append((status, json.dumps({"time": 1, "states": states})))
    return [
        (n, MIDNIGHT + 30 * (n // 2), *resp)
        for n, resp in enumerate(responses, start=-5)
    ]


def write_edge_case_dataset(data_dir):
    readings = edge_case_readings()
    rng = random.Random(10)
    served = {
        row[:3]: (
            *row[:3],
            5_500.0,
            101.01,
            3,
            rng.choice([None, 5, row[7], 2**40]),
            1.5,
            2.5,
        )
        for row in [*readings[::4], Reading("01d000"), Reading(None, None, None)]
    }
    records = edge_case_records(readings)
    snapshots = edge_case_snapshots(readings)
    return write_dataset(
        data_dir, readings, records, snapshots, served.values(), REGIONS
    )
