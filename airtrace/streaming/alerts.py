"""Streaming alerts and data quality metrics computed from the topic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from airtrace.dataset import Dataset
from airtrace.functions.clock import broker_second, floor_to, observed_date
from airtrace.functions.logic import all_of
from airtrace.functions.readings import is_airborne, is_complete, is_flight_point
from airtrace.operators.cleaning import to_points
from airtrace.operators.joins import anti_join
from airtrace.operators.messages import decode_messages
from airtrace.operators.sequences import merge_intervals
from airtrace.operators.spatial import join_regions
from airtrace.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    MEASURES,
    OBSERVATION_COLUMNS,
    READING_KEY,
    STRING,
    schema,
)
from airtrace.scratch import Materializer, new_scratch_path
from airtrace.sources.tables import (
    BY_UTC_DATE,
    PartitionedTable,
    MergeOnReadTable,
    by_day_of,
)
from airtrace.streaming.running import TableStream

REGION_ALERT = schema(
    region_id=BIGINT,
    region_name=STRING,
    aircraft_id=STRING,
    utc_date=DATE,
    first_at=BIGINT,
    last_at=BIGINT,
)
REGION_ALERT_KEY = ("region_id", "aircraft_id", "utc_date")

# A contact session (points with no long gap), its last point, and the next session's start time.
CONTACT = schema(
    aircraft_id=STRING,
    started_at=BIGINT,
    ended_at=BIGINT,
    **dict.fromkeys(MEASURES, DOUBLE),
    next_at=BIGINT,
)
SIGNAL_ALERT = schema(
    aircraft_id=STRING,
    lost_at=BIGINT,
    lat=DOUBLE,
    lon=DOUBLE,
    altitude_m=DOUBLE,
    regained_at=BIGINT,
    status=STRING,
)
SIGNAL_ALERT_KEY = ("aircraft_id", "lost_at")
_MAX_TIMESTAMP = 2**62

QUALITY_WINDOW = schema(
    window_start=BIGINT,
    messages=BIGINT,
    blank_rows=BIGINT,
    incomplete_rows=BIGINT,
    grounded_rows=BIGINT,
    airborne_rows=BIGINT,
    unusable_share=DOUBLE,
)


class RegionAlertStream(TableStream):
    """Maintain one alert per monitored region, aircraft and day the aircraft flew inside it."""

    def __init__(self, spark: SparkSession, root: str, regions: DataFrame):
        super().__init__(spark, root)
        self.regions = regions
        self.table = MergeOnReadTable(
            spark, f"{root}/region_alerts", REGION_ALERT, REGION_ALERT_KEY, BY_UTC_DATE
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_flight_point()).select(
            *READING_KEY, "lat", "lon", observed_date()
        )

    def apply(self, batch: DataFrame, materialize: Materializer) -> None:
        time = col("observed_at")
        matches = join_regions(batch, self.regions).withColumns(
            {"first_at": time, "last_at": time}
        )
        new = materialize(self._widest_spans(matches))
        region_names = self.regions.select("region_id", "region_name")
        merged = self._widest_spans(
            self.table.look_up(new).drop("region_name").unionByName(new)
        )
        self.table.upsert(materialize(merged.join(region_names, "region_id", "left")))

    @staticmethod
    def _widest_spans(intervals: DataFrame) -> DataFrame:
        return intervals.groupBy(*REGION_ALERT_KEY).agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        )


class SignalLossStream(TableStream):
    """Raise alerts for aircraft that stop reporting while above an altitude threshold.

    An alert's ``status`` is 'open' during the gap, 'closed' once the aircraft reports again, and
    'withdrawn' if a late reading invalidates it. The current time is the latest event time across
    all aircraft, so a replay raises the same alerts as the live run.

    State holds each aircraft's contact sessions rather than individual points, so duplicate points
    have no effect. Sessions are partitioned by the next session's start date. Every aircraft's
    latest session is therefore in the null partition, and a live batch reads only that and today's.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_altitude_m: float = 5_000.0,
        max_gap_s: int = 600,
    ):
        super().__init__(spark, root)
        self.above_m = min_altitude_m
        self.silence_s = max_gap_s
        self.contacts = MergeOnReadTable(
            spark,
            f"{root}/contacts",
            CONTACT,
            ["aircraft_id", "next_at"],
            by_day_of("next_at"),
        )
        self.table = MergeOnReadTable(
            spark,
            f"{root}/signal_alerts",
            SIGNAL_ALERT,
            SIGNAL_ALERT_KEY,
            by_day_of("lost_at"),
        )

    def apply(self, batch: DataFrame, materialize: Materializer) -> None:
        time = col("observed_at")
        points = to_points(batch, (*READING_KEY, *MEASURES)).select(
            "*", observed_date()
        )
        intervals = points.withColumns(
            {"started_at": time, "ended_at": time, "horizon": lit(0)}
        )
        incoming = materialize(self._merged(intervals, "utc_date").drop("utc_date"))
        old = materialize(self._spells_around(incoming))
        new = materialize(self._chained(old, incoming))
        unchanged = anti_join(
            self.contacts.read_partitions([None]), old.select(*self.contacts.key)
        )
        old_alerts, new_alerts = (
            self._alerts(unchanged.unionByName(df)) for df in (old, new)
        )
        invalidated = anti_join(old_alerts, new_alerts.select(*SIGNAL_ALERT_KEY))
        withdrawn = invalidated.withColumn("status", lit("withdrawn"))
        # Write sessions last, so a batch retried before they are committed yields the same alerts.
        self.table.upsert(
            materialize(anti_join(new_alerts, old_alerts).unionByName(withdrawn))
        )
        self.contacts.exchange(old, new)

    def read(self) -> DataFrame:
        """Return the open and closed alerts."""
        return self.table.read().filter(col("status") != "withdrawn").drop("status")

    def _spells_around(self, incoming: DataFrame) -> DataFrame:
        """Read the consecutive stored sessions that cover each aircraft's incoming time range."""
        bounds = incoming.groupBy("aircraft_id").agg(
            F.min("started_at").alias("first"),
            (F.max("ended_at") + self.silence_s).alias("last"),
        )
        candidates = self.contacts.read_overlapping(
            bounds.drop("aircraft_id"), "started_at"
        )
        overlaps = (col("started_at") <= col("last")) & (
            _next_contact_or_max() >= col("first")
        )
        return (
            candidates.join(bounds, "aircraft_id")
            .filter(overlaps)
            .select(*CONTACT.names)
        )

    def _chained(self, old: DataFrame, incoming: DataFrame) -> DataFrame:
        """Merge incoming sessions into the stored ones and recompute ``next_at``.

        Each new aircraft starts with an empty sentinel session that precedes all real timestamps.
        """
        new_ids = anti_join(
            incoming.select("aircraft_id").distinct(), old.select("aircraft_id")
        )
        sentinels = new_ids.withColumns(
            dict.fromkeys(("started_at", "ended_at"), lit(-_MAX_TIMESTAMP))
        )
        sessions = old.unionByName(sentinels, True).withColumn(
            "horizon", _next_contact_or_max()
        )
        window = Window.partitionBy("aircraft_id").orderBy("started_at")
        stored_next_at = nullif(F.max("horizon").over(window), lit(_MAX_TIMESTAMP))
        return (
            self._merged(sessions.unionByName(incoming, True))
            .withColumn(
                "next_at", coalesce(lead("started_at").over(window), stored_next_at)
            )
            .select(*CONTACT.names)
        )

    def _merged(self, sessions: DataFrame, *group_cols: str) -> DataFrame:
        """Merge sessions within the gap limit, keeping the last point (ties break as in Silver)."""
        rank = struct("ended_at", "altitude_m", "speed_ms", -col("lat"), -col("lon"))
        aggs = max_by(struct(*MEASURES), rank).alias("end"), F.max("horizon").alias(
            "horizon"
        )
        merged = merge_intervals(
            sessions, ["aircraft_id", *group_cols], self.silence_s, *aggs
        )
        return merged.select("*", "end.*").drop("end")

    def _alerts(self, sessions: DataFrame) -> DataFrame:
        """Derive alerts from ``sessions``, which must include the latest session overall."""
        max_event_time = lit(sessions.agg(F.max("ended_at")).first()[0]).cast(BIGINT)
        gap_s = coalesce("next_at", max_event_time) - col("ended_at")
        return (
            sessions.filter(
                (col("altitude_m") > self.above_m) & (gap_s > self.silence_s)
            )
            .withColumn(
                "status", when(col("next_at").isNull(), "open").otherwise("closed")
            )
            .withColumnsRenamed({"ended_at": "lost_at", "next_at": "regained_at"})
            .select(*SIGNAL_ALERT.names)
        )


def _next_contact_or_max() -> Column:
    return coalesce("next_at", lit(_MAX_TIMESTAMP))


class QualityStream(TableStream):
    """Compute throughput and the fraction of unusable messages per broker-time window.

    Spark's state store holds the running counts, one small row per window, and each micro-batch
    upserts the windows that changed.
    """

    def __init__(self, spark: SparkSession, root: str, window_s: int = 300):
        super().__init__(spark, root)
        self.window_s = window_s
        self.table = PartitionedTable(
            spark,
            f"{root}/quality",
            QUALITY_WINDOW,
            ["window_start"],
            by_day_of("window_start"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        all_null = all_of(col(name).isNull() for name in OBSERVATION_COLUMNS)
        complete, airborne = is_complete(), is_airborne()
        return (
            decode_messages(stream, keep=["broker_ts"])
            .groupBy(floor_to(broker_second(), self.window_s).alias("window_start"))
            .agg(
                count("*").alias("messages"),
                count_if(all_null).alias("blank_rows"),
                count_if(~all_null & ~complete).alias("incomplete_rows"),
                count_if(complete & ~airborne).alias("grounded_rows"),
                count_if(complete & airborne).alias("airborne_rows"),
                (count_if(~complete) / count("*")).alias("unusable_share"),
            )
        )

    def apply(self, batch: DataFrame, materialize: Materializer) -> None:
        self.table.upsert(materialize(batch))


def stream_region_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's first and last time in each monitored region, per day."""
    dataset = Dataset(spark, data_dir)
    job = RegionAlertStream(spark, new_scratch_path(spark, "stream"), dataset.regions())
    return job.drain(decode_messages(dataset.record_stream()))


def stream_signal_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signal gaps longer than ten minutes that began above 5000 m, with their end times."""
    observations = decode_messages(Dataset(spark, data_dir).record_stream())
    return SignalLossStream(spark, new_scratch_path(spark, "stream")).drain(
        observations
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by quality category per five-minute window to detect a failing producer."""
    records = Dataset(spark, data_dir).record_stream()
    return QualityStream(spark, new_scratch_path(spark, "stream")).drain(records)
