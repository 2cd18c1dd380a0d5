"""Estimation of position, altitude and velocity from noisy, irregularly sampled readings.

Window functions first reject positions and altitudes inconsistent with most of their neighbours.
A constant-velocity model is then fitted to the rest of each path. This is equivalent to a Kalman
smoother, solved for all paths in a batch at once. Process noise is re-estimated for every step,
so straight flight is heavily smoothed while turns are preserved.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    greatest,
    lag,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from airtrace.dataset import Dataset
from airtrace.functions.geo import to_cartesian, to_lat_lon
from airtrace.functions.readings import (
    MAX_ALTITUDE_M,
    MAX_SPEED_MS,
    POSITION_TOLERANCE_M,
    max_plausible_distance_m,
)
from airtrace.operators.kernels import map_paths, register_module_by_value
from airtrace.operators.sequences import day_window, is_own_day, with_day_overlap
from airtrace.schemas import DOUBLE, MEASURES, PATH_KEY, extend_schema

register_module_by_value(__name__)

MAX_CLIMB_MS = 25.0

_POSITION_AXES = ("x", "y", "z")
_NEIGHBOUR_OFFSETS = (1, 2, -1, -2)
_ALTITUDE_TOLERANCE_M = 150.0

# Process noise (velocity variance per second, m^2/s^3): steady-flight floor and initial estimate.
_CALM_DRIFT = 0.02
_INITIAL_DRIFT = 1.0
_REFITS = 2

# Weak zero-velocity prior that matters only when a single fix leaves velocity undetermined.
_VELOCITY_PRIOR = 1e-8


def smooth_paths(
    points: DataFrame,
    position_noise_m: float = 40.0,
    altitude_noise_m: float = 8.0,
    max_gap_s: int = 300,
) -> DataFrame:
    """Return a smoothed estimate per point, with flags for rejected positions and altitudes.

    Smoothing never crosses a gap longer than ``max_gap_s`` or an implausible jump. Altitudes
    above ``MAX_ALTITUDE_M`` are rejected and do not affect the fit. Altitude is null if it was
    rejected and cannot be imputed from its neighbours. Velocity is null if it is based on fewer
    than two valid readings or is physically implausible.
    """
    flagged = _flag_outliers(
        with_day_overlap(points, 3 * max_gap_s, 3 * max_gap_s), max_gap_s
    )
    channels = (
        (
            _POSITION_AXES,
            "position_rejected",
            position_noise_m,
            MAX_SPEED_MS,
            POSITION_TOLERANCE_M,
        ),
        (
            ("altitude_m",),
            "altitude_rejected",
            altitude_noise_m,
            MAX_CLIMB_MS,
            _ALTITUDE_TOLERANCE_M,
        ),
    )

    def smooth_batch(paths: pa.Table, path_starts: np.ndarray) -> pa.Table:
        time = paths["observed_at"].to_numpy()
        is_segment_start = np.diff(time, prepend=time[0]) > max_gap_s
        is_segment_start[path_starts] = True
        columns = dict(zip(paths.column_names, paths.columns))
        for names, rejected_col, noise, max_rate, tolerance in channels:
            values = np.array([paths[name].to_numpy() for name in names])
            is_valid = ~paths[rejected_col].to_numpy()
            breaks = is_segment_start | _flag_jumps(
                time, values, is_valid, is_segment_start, max_rate, tolerance
            )
            level, rate = _fit_motion(time, values, is_valid, breaks, noise)
            for axis, name in enumerate(names):
                columns[name] = pa.array(level[axis])
                columns[f"{name}_rate"] = pa.array(rate[axis], from_pandas=True)
        return pa.table(columns)

    rate_fields = {f"{name}_rate": DOUBLE for name in (*_POSITION_AXES, "altitude_m")}
    fitted = map_paths(
        flagged,
        [*PATH_KEY, "day"],
        smooth_batch,
        extend_schema(flagged.schema, **rate_fields),
    )

    lat, lon = to_lat_lon(*map(col, _POSITION_AXES))
    phi, lam = radians("lat"), radians("lon")
    vx, vy, vz = (col(f"{axis}_rate") for axis in _POSITION_AXES)
    v_radial = vx * cos(lam) + vy * sin(lam)
    is_plausible_speed = sqrt(vx * vx + vy * vy + vz * vz) <= MAX_SPEED_MS
    altitude = greatest("altitude_m", lit(0.0))
    can_impute = col("altitude_m_rate").isNotNull() & (altitude <= MAX_ALTITUDE_M)
    return (
        fitted.where(is_own_day())
        .withColumns({"lat": lat, "lon": lon})
        .select(
            *PATH_KEY,
            "observed_at",
            "lon",
            "lat",
            when(~col("altitude_rejected") | can_impute, altitude).alias("altitude_m"),
            when(is_plausible_speed, vy * cos(lam) - vx * sin(lam)).alias("east_ms"),
            when(is_plausible_speed, vz * cos(phi) - v_radial * sin(phi)).alias(
                "north_ms"
            ),
            col("altitude_m_rate").alias("climb_ms"),
            "position_rejected",
            "altitude_rejected",
        )
    )


def _flag_outliers(points: DataFrame, max_gap_s: int) -> DataFrame:
    """Flag repeated fixes and readings inconsistent with most of their four nearest neighbours."""
    current = struct("observed_at", *_POSITION_AXES, "altitude_m", "speed_ms")
    neighbour_exprs = {
        f"witness_{i}": lag(current, offset).over(day_window(PATH_KEY))
        for i, offset in enumerate(_NEIGHBOUR_OFFSETS)
    }
    neighbours = [col(name) for name in neighbour_exprs]
    gaps = [F.abs(other["observed_at"] - col("observed_at")) for other in neighbours]

    def fails_majority_vote(checks: list[Column]) -> Column:
        votes = [
            zeroifnull(when(gap <= max_gap_s, 2 * is_consistent.cast("int") - 1))
            for gap, is_consistent in zip(gaps, checks)
        ]
        return sum(votes) < 0

    distances = [
        sqrt(sum(F.pow(other[axis] - col(axis), 2) for axis in _POSITION_AXES))
        for other in neighbours
    ]
    is_stale = (gaps[0] <= max_gap_s) & distances[0].eqNullSafe(0.0)
    is_jump = fails_majority_vote(
        [
            dist <= max_plausible_distance_m(current, other)
            for dist, other in zip(distances, neighbours)
        ]
    )
    is_spike = fails_majority_vote(
        [
            F.abs(other["altitude_m"] - col("altitude_m"))
            <= gap * MAX_CLIMB_MS + _ALTITUDE_TOLERANCE_M
            for gap, other in zip(gaps, neighbours)
        ]
    )
    cartesian = dict(zip(_POSITION_AXES, to_cartesian(col("lat"), col("lon"))))
    valid_altitude = when(col("altitude_m") <= MAX_ALTITUDE_M, col("altitude_m"))
    points_with_neighbours = points.withColumns(
        {**cartesian, "altitude_m": valid_altitude}
    ).withColumns(neighbour_exprs)
    return points_with_neighbours.select(
        *PATH_KEY,
        "day",
        "observed_at",
        *_POSITION_AXES,
        zeroifnull("altitude_m").alias("altitude_m"),
        (is_stale | is_jump).alias("position_rejected"),
        (col("altitude_m").isNull() | is_spike).alias("altitude_rejected"),
    )


def _flag_jumps(
    time: np.ndarray,
    values: np.ndarray,
    is_valid: np.ndarray,
    is_segment_start: np.ndarray,
    max_rate: float,
    tolerance: float,
) -> np.ndarray:
    """Flag valid readings implausibly far from the previous one, as when an address is shared."""
    valid_indices = np.flatnonzero(is_valid)
    distances = np.linalg.norm(np.diff(values[:, valid_indices]), axis=0)
    same_segment = np.diff(np.cumsum(is_segment_start)[valid_indices]) == 0
    is_jump = np.zeros_like(is_valid)
    is_jump[valid_indices[1:]] = same_segment & (
        distances > max_rate * np.diff(time[valid_indices]) + tolerance
    )
    return is_jump


def _fit_motion(
    time: np.ndarray,
    values: np.ndarray,
    is_valid: np.ndarray,
    is_segment_start: np.ndarray,
    noise: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the level and rate of each row of ``values``, fitting each segment independently.

    Here and in the helpers below, arrays stack one small matrix per reading along the last axis.
    """
    segment_id = np.cumsum(is_segment_start) - 1
    can_estimate_rate = (np.bincount(segment_id, weights=is_valid) >= 2)[segment_id]
    is_linked = ~is_segment_start[1:] & can_estimate_rate[1:]
    weight = (is_valid | ~can_estimate_rate) / noise**2

    dt = np.where(is_linked, np.diff(time), 1).astype(float)
    one, zero = np.ones_like(dt), np.zeros_like(dt)
    transition = np.array([[one, dt], [zero, one]])
    # Inverse process noise covariance of each step's level and rate, at unit noise intensity.
    unit_precision = np.array([[12 / dt**3, -6 / dt**2], [-6 / dt**2, 4 / dt]])

    measurement_precision = np.zeros((2, 2, len(time)))
    measurement_precision[0, 0], measurement_precision[1, 1] = weight, _VELOCITY_PRIOR
    information_vector = np.array([values * weight, np.zeros_like(values)])
    process_noise = _INITIAL_DRIFT
    for _ in range(1 + _REFITS):
        process_precision = unit_precision * (is_linked / process_noise)
        coupling = _multiply_blocks(_transpose_blocks(transition), process_precision)
        diagonal = measurement_precision.copy()
        diagonal[..., :-1] += _multiply_blocks(coupling, transition)
        diagonal[..., 1:] += process_precision
        state = _solve_block_tridiagonal(diagonal, -coupling, information_vector)
        residual = state[..., 1:] - _multiply_blocks(transition, state[..., :-1])
        process_noise = _CALM_DRIFT + (
            residual * _multiply_blocks(unit_precision, residual)
        ).mean(axis=(0, 1))
    level, rate = state
    return level, np.where(can_estimate_rate, rate, np.nan)


def _solve_block_tridiagonal(
    diagonal: np.ndarray, upper: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a symmetric block-tridiagonal system of 2 x 2 blocks by cyclic reduction.

    Eliminating the odd unknowns halves the system, so there is no loop over readings.
    """
    if diagonal.shape[-1] == 1:
        return _multiply_blocks(_invert_blocks(diagonal), rhs)
    odd_inverse = _invert_blocks(diagonal[..., 1::2])
    odd_rhs = rhs[..., 1::2]
    even_upper = upper[..., 0::2]
    odd_upper = upper[..., 1::2]
    num_odd = even_upper.shape[-1]
    num_inner = odd_upper.shape[-1]
    next_factor = _multiply_blocks(even_upper, odd_inverse)
    previous_factor = _multiply_blocks(
        _transpose_blocks(odd_upper), odd_inverse[..., :num_inner]
    )

    even_diagonal = diagonal[..., 0::2].copy()
    even_rhs = rhs[..., 0::2].copy()
    even_diagonal[..., :num_odd] -= _multiply_blocks(
        next_factor, _transpose_blocks(even_upper)
    )
    even_diagonal[..., 1:] -= _multiply_blocks(previous_factor, odd_upper)
    even_rhs[..., :num_odd] -= _multiply_blocks(next_factor, odd_rhs)
    even_rhs[..., 1:] -= _multiply_blocks(previous_factor, odd_rhs[..., :num_inner])
    even_solution = _solve_block_tridiagonal(
        even_diagonal,
        -_multiply_blocks(next_factor[..., :num_inner], odd_upper),
        even_rhs,
    )

    adjusted_rhs = odd_rhs - _multiply_blocks(
        _transpose_blocks(even_upper), even_solution[..., :num_odd]
    )
    adjusted_rhs[..., :num_inner] -= _multiply_blocks(odd_upper, even_solution[..., 1:])
    solution = np.empty_like(rhs)
    solution[..., 0::2], solution[..., 1::2] = even_solution, _multiply_blocks(
        odd_inverse, adjusted_rhs
    )
    return solution


def _multiply_blocks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ijn,jkn->ikn", a, b)


def _transpose_blocks(blocks: np.ndarray) -> np.ndarray:
    return blocks.swapaxes(0, 1)


def _invert_blocks(blocks: np.ndarray) -> np.ndarray:
    (a, b), (c, d) = blocks
    return np.array([[d, -b], [-c, a]]) / (a * d - b * c)


def track_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed position, altitude and velocity of each point."""
    return smooth_paths(Dataset(spark, data_dir).points("callsign", *MEASURES))
