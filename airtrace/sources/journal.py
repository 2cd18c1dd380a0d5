"""Write-ahead log that stages changes before they are applied, so the next run can recover them."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtrace import files


@dataclass(frozen=True)
class Journal:
    """A write-ahead log with Parquet entries in ``_staged`` and commit markers in ``_applied``."""

    spark: SparkSession
    folder: str

    @contextmanager
    def entry(
        self, df: DataFrame, entry_name: str | None = None
    ) -> Iterator[DataFrame]:
        """Stage ``df`` and yield the staged rows for the caller to apply.

        The commit marker is retained only if ``entry_name`` is given.
        """
        name = entry_name or uuid.uuid4().hex
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._staging(name), mode="overwrite")
        yield self.spark.read.schema(df.schema).parquet(self._staging(name))
        files.touch(self.spark, self._receipt(name))
        for cleanup_path in [
            self._staging(name),
            *([] if entry_name else [self._receipt(name)]),
        ]:
            fs, hadoop_path = files.resolve(self.spark, cleanup_path)
            fs.delete(hadoop_path, True)

    @contextmanager
    def resuming(self) -> Iterator[list[DataFrame]]:
        """Yield pending entries for replay and mark them as applied on successful exit."""
        names = self.unfinished()
        yield [self.spark.read.parquet(self._staging(name)) for name in names]
        for name in names:
            files.touch(self.spark, self._receipt(name))

    def unfinished(self) -> list[str]:
        """Return the names of entries that are fully staged but not yet marked as applied."""
        names = files.list_names(self.spark, f"{self.folder}/_staged")
        staged = [
            n for n in names if files.exists(self.spark, f"{self._staging(n)}/_SUCCESS")
        ]
        return [name for name in staged if not self.is_applied(name)]

    def is_applied(self, name: str) -> bool:
        """Return whether a commit marker exists for the named entry."""
        return files.exists(self.spark, self._receipt(name))

    def _staging(self, name: str) -> str:
        return f"{self.folder}/_staged/{name}"

    def _receipt(self, name: str) -> str:
        return f"{self.folder}/_applied/{name}"
