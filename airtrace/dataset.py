"""Access to the input tables read by every ``(spark, data_dir)`` query in this library."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtrace.operators.cleaning import to_points, to_silver
from airtrace.operators.legs import to_legs
from airtrace.operators.summary import summarize_tracks
from airtrace.schemas import (
    MEASURES,
    OBSERVATION,
    OBSERVATION_COLUMNS,
    READING_KEY,
    REGION,
    SNAPSHOT,
    TRACK,
)
from airtrace.sources.layers import read_layer, stream_layer
from airtrace.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """Input tables under ``folder``, each a Parquet file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def bronze_path(self) -> str:
        """Path to the raw Bronze readings."""
        return self._path("bronze_observations")

    @property
    def snapshots_path(self) -> str:
        """Path to the feed snapshots."""
        return self._path("feed_snapshots")

    @property
    def topic(self) -> FolderTopic:
        """File-backed topic containing the archived broker records."""
        return FolderTopic(self._path("topic_messages"))

    def bronze(self) -> DataFrame:
        """Read the raw Bronze readings."""
        return read_layer(self.spark, self.bronze_path, OBSERVATION)

    def bronze_stream(self) -> DataFrame:
        """Read the raw Bronze readings as a stream."""
        return stream_layer(self.spark, self.bronze_path, OBSERVATION)

    def records(self) -> DataFrame:
        """Read the broker records."""
        return self.topic.read(self.spark)

    def record_stream(self) -> DataFrame:
        """Read the broker records as a stream."""
        return self.topic.subscribe(self.spark)

    def snapshots(self) -> DataFrame:
        """Read the feed snapshots."""
        return read_layer(self.spark, self.snapshots_path, SNAPSHOT)

    def served_tracks(self) -> DataFrame:
        """Read the serving table's contents from before this run."""
        return read_layer(self.spark, self._path("served_tracks"), TRACK)

    def regions(self) -> DataFrame:
        """Read the bounding boxes of the monitored regions."""
        return read_layer(self.spark, self._path("region_boxes"), REGION)

    def silver(self, *columns: str) -> DataFrame:
        """Derive Silver from Bronze, selecting the key and ``columns`` (default: all)."""
        return to_silver(self.bronze(), _with_key_columns(columns))

    def points(self, *columns: str) -> DataFrame:
        """Derive flight-path points from Bronze, selecting the key and ``columns`` (default: all)."""
        return to_points(self.bronze(), _with_key_columns(columns))

    def gold(self) -> DataFrame:
        """Derive Gold from Bronze."""
        return summarize_tracks(self.silver())

    def legs(self) -> DataFrame:
        """Derive individual flight legs from Bronze."""
        return to_legs(self.points("callsign", *MEASURES))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def _with_key_columns(columns: tuple[str, ...]) -> tuple[str, ...]:
    return (*READING_KEY, *columns) if columns else OBSERVATION_COLUMNS
