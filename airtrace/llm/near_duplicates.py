"""Near-duplicate document detection using b-bit MinHash, verified on the full shingle sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from airtrace.llm.minhash import MinHash
from airtrace.llm.similarity import TEXTS_PER_BLOCK, group_similar
from airtrace.operators.joins import join_lookup
from airtrace.operators.ranking import first_per_group
from airtrace.scratch import materialize, temporary_tables


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the minimum ``doc_id`` in a connected component of similar texts, and that
    document is marked ``kept``. Only ``doc_id`` and ``text`` are read; texts are never truncated.

    A null or blank text has no shingles and forms a singleton component. So does a row with a null
    id, which is kept with a null ``component_id``. Duplicate input rows produce duplicate results,
    and empty input returns no rows.
    """
    with temporary_tables(documents.sparkSession) as store:
        groups = group_similar(
            documents, _as_single_part, minhash, store, block_texts=block_texts
        )
        return materialize(
            groups.select(
                "doc_id",
                col("size").alias("n_shingles"),
                col("first_doc_id").alias("component_id"),
                col("doc_id").eqNullSafe(col("first_doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns.

    For rows with the same id, the text that sorts first is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicates(documents, minhash)
    dropped = materialize(
        groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("!kept")
    )
    rows = documents.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    flagged = join_lookup(
        rows.filter(col("doc_id").isNotNull()), dropped, ["doc_id"], "left"
    )
    deduplicated = first_per_group(
        flagged.filter(col("kept").isNull()), ["doc_id"], [col("row.text")]
    )
    return deduplicated.select("row.*").union(documents.filter(col("doc_id").isNull()))


def _as_single_part(documents: DataFrame) -> DataFrame:
    return documents.withColumn("part", lit(0))
