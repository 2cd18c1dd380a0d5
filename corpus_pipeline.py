"""From raw documents to training tokens: filter, deduplicate twice, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Every stage except the last preserves the columns of
``docs``. All stages handle text of any length without truncation and return an empty DataFrame
for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from airtrace.llm.corpus import Corpus
from airtrace.llm.near_duplicates import drop_near_duplicates
from airtrace.llm.passages import remove_repeated_passages
from airtrace.llm.queries import fit_quality, load_vocabulary, plan_source_mix
from airtrace.llm.tokens import tokenize
from airtrace.scratch import materialize, temporary_tables
from airtrace.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the compression classifier, treating null text as empty."""
    return fit_quality(Corpus(spark, sf_dir)).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each cluster.

    Documents are clustered using an 80% similarity threshold on five-word shingles. Rows with null
    or empty text or a null ID are retained. Rows that share an ID are deduplicated to one row.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping each only in the first document that contains it.

    Documents that become empty are dropped. Text is unchanged for rows with null or empty text or
    a null ID. Duplicate rows have the same passages removed.
    """
    deduped_docs = remove_repeated_passages(docs)
    if "n_chars" not in deduped_docs.columns:
        return deduped_docs
    return deduped_docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting each 0, 1 or 2 times with the same ID.

    Documents with no words are excluded. Null is treated as a distinct source, and duplicate rows
    are treated as separate documents.
    """
    return plan_source_mix(docs).documents(docs).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece IDs, validated by decoding. Null text yields null IDs."""
    return tokenize(docs, load_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet.

    Tables are written to the shared directory, and only the final table is retained.
    """
    docs = Corpus(spark, sf_dir).documents()
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize_temp:
        for _, stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
