"""Entry points that run each operator on a corpus directory with production settings."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from airtrace.llm import quality, toxicity
from airtrace.llm.chat import to_examples, to_segments
from airtrace.llm.corpus import Corpus
from airtrace.llm.fingerprints import build_lexicon, fingerprint
from airtrace.llm.learning import in_fold
from airtrace.llm.minhash import MinHash
from airtrace.llm.mixing import MixPlan, MixConfig, assign_cyclic_weights, plan_mix
from airtrace.llm.near_duplicates import find_near_duplicates
from airtrace.llm.passages import find_repeated_passages
from airtrace.llm.search import quantize, top_k
from airtrace.llm.tokens import tokenize
from airtrace.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from airtrace.llm.vocabulary import Vocabulary

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(scale=1.5, max_epochs=2)
TOKENIZER_FILE = "piece_bpe_32k.model"


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text with a loss mask and a validity flag."""
    return to_examples(to_segments(Corpus(spark, data_dir).conversations()))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model learned from the rules."""
    return classify_urls(Corpus(spark, data_dir).pages(), URL_RULES)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    return tokenize(Corpus(spark, data_dir).documents(), load_vocabulary())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking pairs at least 85% similar."""
    return find_near_duplicates(
        Corpus(spark, data_dir).documents(), MinHash(percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity, holding out a third of the labels for evaluation."""
    corpus = Corpus(spark, data_dir)
    is_holdout = in_fold(3, 1)
    model = toxicity.train_toxicity_model(
        corpus.documents(), _training_labels(corpus, "toxic", is_holdout)
    )
    return _predict_holdout(
        corpus, model.score(col("text")), is_holdout, toxicity.THRESHOLD
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    return plan_source_mix(Corpus(spark, data_dir).documents()).taken_words()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th id by quantized inner product, excluding itself."""
    embeddings = Corpus(spark, data_dir).embeddings()
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out a fifth of the labels for evaluation."""
    corpus = Corpus(spark, data_dir)
    score = fit_quality(corpus).score(col("text"))
    return _predict_holdout(corpus, score, _is_quality_holdout(), quality.THRESHOLD)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a corpus-wide lexicon."""
    documents = Corpus(spark, data_dir).documents()
    return fingerprint(documents, build_lexicon(documents))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document and report what was removed."""
    return find_repeated_passages(Corpus(spark, data_dir).documents())


def fit_quality(corpus: Corpus) -> quality.QualityModel:
    """Train the quality model on the corpus labels, excluding the holdout set."""
    labels = _training_labels(corpus, "quality", _is_quality_holdout())
    return quality.train_quality_model(corpus.documents(), labels)


def plan_source_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, cycling through source weights 3, 1, 2."""
    return plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), MIX_CONFIG
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def sql_for(name: str) -> str:
    """Load a brute-force DuckDB reference query, which expects views named after the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _is_quality_holdout() -> Column:
    return in_fold(5, 0)


def _training_labels(
    corpus: Corpus, label_column: str, is_holdout: Column
) -> DataFrame:
    return (
        corpus.labels()
        .filter(~is_holdout)
        .select("doc_id", col(label_column).alias("label"))
    )


def _predict_holdout(
    corpus: Corpus, score: Column, is_holdout: Column, threshold: float
) -> DataFrame:
    scored = corpus.documents().select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
