"""Merge-on-read revisions, stored alongside a table until there are enough to justify compaction.

A revision row has the table's columns, a ``_key`` struct identifying the rows it replaces, and a
``_revision`` number. For each key, the rows of the highest revision supersede all others. A key
is deleted by a tombstone: a revision whose only row is marked ``_deleted``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import BooleanType, StructType

from airtrace import files
from airtrace.operators.joins import anti_join
from airtrace.schemas import BIGINT, extend_schema


def revisions_folder(table_path: str) -> str:
    """Return the table's revisions directory, which plain Parquet readers ignore."""
    return f"{table_path}/_revisions/rows"


def read_revisions(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    key_schema: StructType | None = None,
) -> DataFrame | None:
    """Read a table's revisions, if any. ``key_schema`` is inferred from the files if omitted."""
    path = revisions_folder(table_path)
    if not (
        files.exists(spark, path)
        and files.count_matches(spark, f"{path}/*=*/*.parquet")
    ):
        return None
    key_schema = key_schema or spark.read.parquet(path).schema["_key"].dataType
    read_schema = extend_schema(
        schema, _key=key_schema, _revision=BIGINT, _deleted=BooleanType()
    )
    return (
        spark.read.schema(read_schema)
        .parquet(path)
        .filter(col("_revision").isNotNull())
    )


def apply_revisions(df: DataFrame, revisions: DataFrame | None) -> DataFrame:
    """Replace each revised key's rows with its latest revision, dropping deleted keys."""
    if revisions is None:
        return df
    rank = F.rank().over(Window.partitionBy("_key").orderBy(desc("_revision")))
    latest = revisions.withColumn("_age", rank).filter(
        (col("_age") == 1) & ~col("_deleted")
    )
    return anti_join(df, revisions.select("_key.*")).union(latest.select(*df.columns))
