"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from typing import Any

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """The names directly inside a folder; none if it does not exist."""
    fs, hadoop_path = resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_disk_usage(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the number of files under a directory and their total size in bytes."""
    fs, hadoop_path = resolve(spark, directory)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories if it does not already exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if the paths are equal or nested, as a write could corrupt the source."""
    resolved = (resolve(spark, path) for path in (source, target))
    source_uri, target_uri = (
        f"{fs.makeQualified(hadoop_path)}/" for fs, hadoop_path in resolved
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(f"{target} overlaps its source {source}")
