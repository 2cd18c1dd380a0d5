"""URL filtering with host and path rules, falling back to a character n-gram model.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. Their
per-character log-likelihood ratio is calibrated on held-out URLs to give the probability that a
URL should be blocked.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from airtrace.llm.batches import map_values, ranges, texts_to_buffer
from airtrace.llm.learning import Calibration
from airtrace.operators.joins import join_lookup
from airtrace.operators.kernels import register_module_by_value
from airtrace.scratch import Materializer, materialize, temporary_tables

register_module_by_value(__name__)

ALLOW, BLOCK = "allow", "block"
MAX_ORDER = 4
MAX_COLLECTED_GRAMS = 500_000

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"A rule needs a host and the verdict {ALLOW} or {BLOCK}")


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``. Host and path are empty for null or without ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 2)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties go to the longer host, then to the blocking rule. The rules compile to one expression,
    which scales to hundreds of rules; train the model on longer lists instead.
    """
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK)
    )
    result_type = "struct<rule:string,verdict:string>"
    matches = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(result_type),
        )
        for rule in reversed(sorted_rules)
    )
    return coalesce(*matches, lit(None).cast(result_type))


@dataclass(frozen=True)
class MarkovModel:
    """A byte-level model with Witten-Bell smoothing, stored as sorted lookup tables per order.

    An n-gram's probability is its ``mass`` plus its context's ``escape`` probability times the
    next lower-order probability. Unknown contexts back off entirely to the lower order.
    """

    masses: list[tuple[np.ndarray, np.ndarray]]
    escapes: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def from_masses(
        cls, ngram_masses: dict[bytes, float], max_order: int
    ) -> "MarkovModel":
        """Build a model from n-gram masses; a context's leftover mass is its escape probability."""
        masses, escapes = [], []
        for length in range(1, max_order + 2):
            ngrams = sorted(ngram for ngram in ngram_masses if len(ngram) == length)
            keys = np.array([int.from_bytes(ngram) for ngram in ngrams], np.uint64)
            values = np.array([ngram_masses[ngram] for ngram in ngrams])
            contexts, context_indices = np.unique(keys >> 8, return_inverse=True)
            masses.append((keys, values))
            escapes.append((contexts, 1 - np.bincount(context_indices, values)))
        return cls(masses, escapes)

    def probabilities(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the probability of the byte at each position, given the preceding bytes."""
        probs = np.full(len(positions), 1 / 256)
        ngrams = np.zeros(len(positions), np.uint64)
        for order, (masses, escapes) in enumerate(zip(self.masses, self.escapes)):
            ngrams |= data[positions - order].astype(np.uint64) << (8 * order)
            probs = (
                _look_up(*masses, ngrams, 0.0)
                + _look_up(*escapes, ngrams >> 8, 1.0) * probs
            )
        return probs


@dataclass(frozen=True)
class UrlModel:
    """Markov models of accepted and rejected URLs, with a calibrated log-likelihood ratio."""

    accepted: MarkovModel
    rejected: MarkovModel
    calibration: Calibration

    def score(self, url: Column) -> Column:
        """Return the probability that a URL should be blocked, based on its host and path."""

        def score_batch(addresses: pa.Array) -> np.ndarray:
            log_ratios = _log_ratio(self.accepted, self.rejected, addresses)
            return self.calibration.probability(log_ratios[:, None])

        return map_values(
            _padded_address(url, len(self.accepted.masses) - 1), score_batch, "double"
        )

    def with_scores(self, pages: DataFrame) -> DataFrame:
        """Add a ``block_score`` column computed from ``url``."""
        return pages.withColumn("block_score", self.score(col("url")))


@dataclass(frozen=True)
class DistributedUrlModel:
    """A ``UrlModel`` too large to collect; n-grams stay in a DataFrame and scoring uses joins."""

    grams: DataFrame
    max_order: int
    calibration: Calibration

    def with_scores(self, pages: DataFrame) -> DataFrame:
        """Add a ``block_score`` column computed from ``url``."""
        log_odds = (
            col("_ratio") * float(self.calibration.weights[0]) + self.calibration.bias
        )
        address = _padded_address(col("url"), self.max_order)
        with temporary_tables(pages.sparkSession) as materializer:
            ratios_df = _with_log_ratios(
                pages, address, self.grams, self.max_order, materializer
            )
            scored_df = ratios_df.withColumn("block_score", 1 / (1 + exp(-log_odds)))
            return materialize(scored_df.drop("_ratio"))


def train_url_model(
    examples: DataFrame, max_order: int = MAX_ORDER, min_share: float = 0.0
) -> UrlModel | DistributedUrlModel:
    """Train on the distinct host and path pairs of rows with a ``url`` and a ``verdict``.

    N-grams with a within-class frequency below ``min_share`` are pruned (none by default). Models
    larger than ``MAX_COLLECTED_GRAMS`` stay distributed and produce the same scores. Calibration
    uses balanced class weights; if either class is missing, every score is 0.5.
    """
    if not 0 <= max_order <= 7:
        raise ValueError("max_order must be 0 to 7")
    labelled_df = examples.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        _padded_address(col("url"), max_order).alias("address"),
        (col("verdict") == BLOCK).cast("int").alias("label"),
    )
    is_holdout = pmod(xxhash64("address"), lit(_CALIBRATION_FOLDS)) == 0
    with temporary_tables(examples.sparkSession) as materializer:
        distinct_df = materializer(labelled_df.distinct())
        ngrams = materializer(
            _frequent_ngrams(distinct_df.filter(~is_holdout), max_order, min_share)
        )
        holdout_df = distinct_df.filter(is_holdout)
        address = col("address")
        if ngrams.count() <= MAX_COLLECTED_GRAMS:
            models = _collect_models(ngrams, max_order)
            log_ratio = map_values(address, partial(_log_ratio, *models), "double")
            ratios_df, build_model = holdout_df.withColumn(
                "_ratio", log_ratio
            ), partial(UrlModel, *models)
        else:
            ratios_df = _with_log_ratios(
                holdout_df, address, ngrams, max_order, materializer
            )
            build_model = partial(DistributedUrlModel, materialize(ngrams), max_order)
        binned_df = ratios_df.select("label", F.round("_ratio", 2).alias("ratio"))
        histogram = binned_df.groupBy("label", "ratio").count().collect()
    labels, log_ratios, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    class_counts = np.bincount(labels.astype(int), counts, minlength=2)
    sample_weights = counts * class_counts.min() / class_counts[labels.astype(int)]
    return build_model(Calibration.fit(log_ratios[:, None], labels, sample_weights))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | DistributedUrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The longest matching rule sets the verdict. Unmatched URLs are blocked if they score above
    ``threshold``. If no model is given, one is trained on the pages that match a rule. Null or
    malformed URLs are scored as an empty address, and long URLs are not truncated. Duplicate rows
    are preserved, and empty input returns no rows. Reads only ``page_id`` and ``url``.
    """
    url = col("url")
    urls_df = pages.select(
        "page_id", url, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    urls_df = urls_df.select(
        "*", inline(array(longest_matching_rule(col("host"), col("path"), rules)))
    )
    scored_df = (model or train_url_model(urls_df)).with_scores(urls_df)
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict)).drop(
        "url"
    )


def _padded_address(url: Column, max_order: int) -> Column:
    address = concat(
        lit(_START * max_order), extract_host(url), extract_path(url), lit(_END)
    )
    return address.cast("binary")


def _frequent_ngrams(
    examples: DataFrame, max_order: int, min_share: float
) -> DataFrame:
    """Return ``label``, ``gram`` and ``mass`` for n-grams with at least ``min_share`` of their class."""
    ngram_count = F.length("address") - max_order
    totals = dict(examples.groupBy("label").agg(F.sum(ngram_count)).collect())
    min_count = lit([min_share * totals.get(label, 0) for label in (0, 1)])[
        col("label")
    ]
    longest = _longest_ngrams(col("address"), max_order)
    context_window = Window.partitionBy("label", _ngram_context())
    return (
        examples.select("label", explode(longest).alias("longest"))
        .groupBy("label", "longest")
        .count()
        .select("label", "count", explode(_suffixes(max_order)).alias("gram"))
        .groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("mass", col("count") / F.sum(col("count") + 1).over(context_window))
        .filter(col("count") >= min_count)
    )


def _longest_ngrams(address: Column, max_order: int) -> Column:
    positions = sequence(lit(1), F.length(address) - max_order)
    return transform(positions, lambda pos: substring(address, pos, max_order + 1))


def _suffixes(max_order: int) -> Column:
    return array(
        *(substring("longest", -length, length) for length in range(1, max_order + 2))
    )


def _ngram_context() -> Column:
    return substring("gram", 1, F.length("gram") - 1)


def _collect_models(ngrams: DataFrame, max_order: int) -> list[MarkovModel]:
    rows = ngrams.select("label", "gram", "mass").collect()
    class_masses = (
        {bytes(row.gram): row.mass for row in rows if row.label == label}
        for label in (0, 1)
    )
    return [MarkovModel.from_masses(masses, max_order) for masses in class_masses]


def _with_log_ratios(
    df: DataFrame,
    address: Column,
    ngrams: DataFrame,
    max_order: int,
    materializer: Materializer,
) -> DataFrame:
    """Add a ``_ratio`` column equivalent to ``_log_ratio`` by joining against the n-gram table."""
    indexed_df = materializer(
        df.withColumns({"_row": monotonically_increasing_id(), "_bytes": address})
    )
    longest = explode(_longest_ngrams(col("_bytes"), max_order)).alias("longest")
    row_ngrams = indexed_df.select("_row", longest)
    ratios_df = materializer(
        _ngram_log_ratios(
            materializer(row_ngrams.select("longest").distinct()),
            ngrams,
            max_order,
            materializer,
        )
    )
    means_df = (
        join_lookup(row_ngrams, ratios_df, ["longest"])
        .groupBy("_row")
        .agg(avg("ratio"))
    )
    return indexed_df.join(means_df.toDF("_row", "_ratio").hint("merge"), "_row").drop(
        "_row", "_bytes"
    )


def _ngram_log_ratios(
    query_ngrams: DataFrame,
    ngrams: DataFrame,
    max_order: int,
    materializer: Materializer,
) -> DataFrame:
    """Return the rejected-to-accepted log ``ratio`` for the last byte of each ``longest`` n-gram."""

    def sum_masses_by(key: Column, prefix: str) -> DataFrame:
        class_masses = (when(col("label") == label, col("mass")) for label in (0, 1))
        sum_exprs = (
            F.sum(mass).alias(f"{prefix}{label}")
            for label, mass in enumerate(class_masses)
        )
        return materializer(ngrams.groupBy(key).agg(*sum_exprs))

    def class_probability(label: int) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            mass, context_mass = (
                zeroifnull(level[f"{prefix}{label}"]) for prefix in ("mass", "taken")
            )
            return mass + (1 - context_mass) * lower_order_prob

        return aggregate("levels", lit(1 / 256), interpolate)

    context = _ngram_context().alias("context")
    suffixes = query_ngrams.withColumn("gram", explode(_suffixes(max_order))).select(
        "*", context
    )
    suffix_masses = materializer(
        join_lookup(suffixes, sum_masses_by(col("gram"), "mass"), ["gram"], "left")
    )
    level = struct(
        F.length("gram").alias("length"), "mass0", "mass1", "taken0", "taken1"
    )
    return (
        join_lookup(suffix_masses, sum_masses_by(context, "taken"), ["context"], "left")
        .groupBy("longest")
        .agg(sort_array(collect_list(level)).alias("levels"))
        .select(
            "longest", log(class_probability(1) / class_probability(0)).alias("ratio")
        )
    )


def _log_ratio(
    accepted: MarkovModel, rejected: MarkovModel, addresses: pa.Array
) -> np.ndarray:
    """Return each padded address's rejected-to-accepted log-likelihood ratio, in nats per byte."""
    data, offsets = texts_to_buffer(addresses)
    padding = len(accepted.masses) - 1
    lengths = np.diff(offsets) - padding
    positions = ranges(offsets[:-1] + padding, lengths)
    log_ratios = np.log(
        rejected.probabilities(data, positions)
        / accepted.probabilities(data, positions)
    )
    return (
        np.bincount(np.repeat(np.arange(len(lengths)), lengths), log_ratios) / lengths
    )


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
):
    if not len(keys):
        return default
    indices = np.minimum(keys.searchsorted(query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
