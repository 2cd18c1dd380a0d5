"""Readers for corpus tables, each a Parquet file or directory named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Reads the tables under ``folder``, which can be on any storage that Spark supports."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._table("documents")

    def labels(self) -> DataFrame:
        """Read the 0/1 ``quality`` and ``toxic`` labels for a subset of ``doc_id`` values."""
        return self._table("labels")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id``, ``url`` and ``html``."""
        return self._table("pages")

    def conversations(self) -> DataFrame:
        """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._table("conversations")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id`` and ``embedding``."""
        return self._table("embeddings")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
