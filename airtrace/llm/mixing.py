"""Mixes sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. With blocks as
the apportionment's seats and targets as its votes, the next block always goes to the source with
the highest quotient of target / (2 * allocated blocks + 1). Consecutive allocations form a shard,
so every shard, and every prefix of the shards, is close to the target proportions. A source fills
its quota with consecutive blocks from a seeded offset, wrapping around if necessary.

Only ids and sizes are shuffled, and no task processes more than a slice of one source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from airtrace.llm.words import word_count
from airtrace.operators.joins import join_lookup, join_null_safe
from airtrace.scratch import materialize, temporary_tables


@dataclass(frozen=True)
class MixConfig:
    """Size settings for a mix and its blocks and shards.

    The mix has ``scale`` times the corpus word count. No source is used more than ``max_epochs``
    times; any shortfall is redistributed among the other sources by weight.
    """

    scale: float = 1.0
    max_epochs: int = 2
    block_words: int = 64
    shard_blocks: int = 2**16
    seed: int = 0

    def __post_init__(self):
        if (
            self.scale < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "scale must not be negative, and the counts must be at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``sources`` has each ``source`` with its ``weight``, ``source_size`` and ``target`` in words.
    ``quotas`` has the number of ``blocks`` per source and ``shard``. ``layout`` has every
    document with its ``size``, its ``offset`` in its source, and the columns of ``sources``.
    """

    recipe: MixConfig
    sources: DataFrame
    quotas: DataFrame
    layout: DataFrame

    def taken_words(self) -> DataFrame:
        """Return every document with its sampled word count as ``taken``, including repeats."""
        sampled_words = lit(0)
        for pass_index in range(self.recipe.max_epochs + 1):
            start = _position(lit(pass_index))
            overlap = least(start + col("size"), "quota") - greatest(start, lit(0))
            sampled_words += greatest(overlap, lit(0))
        return self.layout.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def copies(self) -> DataFrame:
        """Assign each sampled copy of a document to the ``shard`` containing its middle word.

        The range join to shards is binned by page, a block range about the size of a shard's quota.
        """
        block = floor(col("middle") / self.recipe.block_words)
        sampled = (
            self.layout.filter(col("size") > 0)
            .withColumn("lap", explode(sequence(lit(0), lit(self.recipe.max_epochs))))
            .withColumn("middle", _position(col("lap")) + floor(col("size") / 2))
            .filter((col("middle") >= 0) & (col("middle") < col("quota")))
            .withColumns({"block": block, "page": floor(block / col("page_blocks"))})
        )
        bounds = (col("first_block"), col("first_block") + col("blocks") - 1)
        page = explode(
            sequence(*(floor(bound / col("page_blocks")) for bound in bounds))
        )
        shard_lookup = self.quotas.filter(col("blocks") > 0).select(
            "source_no", "shard", "first_block", "blocks", page.alias("page")
        )
        epoch = floor(col("middle") / col("source_size"))
        return (
            join_lookup(sampled, shard_lookup, ["source_no", "page"])
            .filter(col("block").between(*bounds))
            .select("doc_id", "lot", "shard", epoch.alias("epoch"))
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return ``shard``, ``epoch`` and the full row as ``document`` for each of ``copies``."""
        rows = documents.select(
            "doc_id",
            _sampling_hash(self.recipe).alias("lot"),
            struct("*").alias("document"),
        )
        keys = {"id": zeroifnull("doc_id")}
        deduplicated = (
            rows.withColumns(keys).drop("doc_id").dropDuplicates(["id", "lot"])
        )
        sampled = deduplicated.join(
            self.copies().withColumns(keys).hint("merge"), ["id", "lot"]
        )
        return sampled.select("shard", "epoch", "document")


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in weights])[source_index % len(weights)]
    return documents.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of documents with ``doc_id``, ``source`` and ``text``, by ``weight`` per source.

    The mix is deterministic for the same rows, config and seed, regardless of row order and
    partitioning. Null is a valid source. Sources without a positive weight and null or blank texts
    contribute nothing. Duplicate rows count as separate documents. Ties between quotients go to
    the source that sorts first. A long document spans multiple blocks, other columns are not read,
    and empty input produces an empty mix.
    """
    sizes = materialize(
        documents.select(
            "doc_id",
            "source",
            _sampling_hash(config).alias("lot"),
            word_count("text").alias("size"),
        )
    )
    # Slices are ranges of the sampling hash, so the slice count does not affect document order.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sliced = sizes.withColumns(
        {
            "source_key": _source_key(),
            "slice": shiftright("lot", 62 - num_partitions.bit_length()),
        }
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("slice")
    )
    slices = materialize(
        sliced.groupBy("source_key", "source", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("earlier", cumulative_words - col("words"))
    )
    totals = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    with temporary_tables(documents.sparkSession) as store:
        targets = store(_compute_source_targets(totals, weights, config))
        quotas = materialize(allocate_shard_blocks(targets, config.shard_blocks))
        sources = materialize(_select_blocks(targets, quotas, config))
    slice_window = Window.partitionBy("source_key", "slice").orderBy(
        "lot", "doc_id", "size"
    )
    offset_in_slice = F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = join_lookup(
        sliced, slices.drop("source", "words"), ["source_key", "slice"]
    )
    source_lookup = sources.withColumn("source_key", _source_key()).drop("source")
    layout = join_lookup(with_offsets, source_lookup, ["source_key"]).withColumn(
        "offset", col("earlier") + zeroifnull(offset_in_slice)
    )
    return MixPlan(config, sources, quotas, layout)


def allocate_shard_blocks(targets: DataFrame, shard_blocks: int) -> DataFrame:
    """Return each source's ``first_block`` and number of ``blocks`` in every ``shard``.

    ``targets`` has ``source_no``, its ``share`` of the mix and the total block count, ``house``.
    Rounding each share of the block count, minus or plus half the number of sources, gives a
    lower and an upper bound on the source's allocation. At each shard boundary, only the few
    blocks between those bounds need to be ranked by quotient.
    """
    shards = sequence(lit(0), floor((col("house") - 1) / shard_blocks))
    shard_window = Window.partitionBy("shard")
    source_window = Window.partitionBy("source_no")
    margin = count("*").over(shard_window) / 2 + 1
    lower_bound, upper_bound = (
        greatest(floor(col("share") * (col("filled") + delta) + 0.5), lit(0))
        for delta in (-margin, margin)
    )
    quotient = col("target") / (2 * col("seat") + 1)
    rank = row_number().over(shard_window.orderBy(quotient.desc(), "source_no"))
    return (
        targets.filter((col("share") > 0) & (col("house") > 0))
        .withColumn("shard", explode(shards))
        .withColumn("filled", least((col("shard") + 1) * shard_blocks, "house"))
        .withColumns({"certain": lower_bound, "possible": upper_bound})
        .withColumn("vacant", col("filled") - F.sum("certain").over(shard_window))
        .withColumn("seat", explode(sequence("certain", "possible")))
        .withColumn("won", rank <= col("vacant"))
        .groupBy("shard", "source_no", "source", "page_blocks")
        .agg((F.min("certain") + count_if("won")).alias("seats"))
        .withColumn(
            "first_block", lag("seats", 1, 0).over(source_window.orderBy("shard"))
        )
        .withColumn("blocks", col("seats") - col("first_block"))
        .drop("seats")
    )


def _compute_source_targets(
    totals: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target by water-filling: weight times a common level, up to capacity.

    With sources in order of saturation, the level that distributes the remaining words rises until
    it reaches the first unsaturated source.
    """
    valid_weights = weights.filter(col("weight").between(0, 1e300))
    max_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = col("weight")
    size = col("source_size")
    all_rows = Window.partitionBy()
    cap = when(weight > 0, size * config.max_epochs).otherwise(0)
    by_saturation = Window.orderBy(try_divide(cap, weight), "source_no")
    words_left = (
        config.scale * F.sum(size).over(all_rows) - F.sum(cap).over(by_saturation) + cap
    )
    weight_left = (
        F.sum(weight).over(all_rows) - F.sum(weight).over(by_saturation) + weight
    )
    total_target = F.sum("target").over(all_rows)
    return (
        join_null_safe(totals, max_weights, ["source"], "left")
        .withColumn("weight", zeroifnull(weight))
        .withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source")))
        )
        .withColumn("level", zeroifnull(try_divide(words_left, weight_left)))
        .withColumn("target", least(cap, weight * F.max("level").over(all_rows)))
        .withColumn("share", zeroifnull(try_divide("target", total_target)))
        .withColumn("house", F.round(total_target / config.block_words).cast("bigint"))
        .withColumn("page_blocks", floor(col("share") * config.shard_blocks) + 1)
        .drop("level")
    )


def _select_blocks(
    targets: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's seeded start offset, ``first_word``, and its ``quota`` in words."""
    size = col("source_size")
    allocations = quotas.groupBy("source_no").agg(F.sum("blocks").alias("seats"))
    num_blocks = greatest(ceil(size / config.block_words), lit(1))
    first_block = pmod(xxhash64(lit(config.seed), "source"), num_blocks)
    return targets.join(allocations, "source_no", "left").withColumns(
        {
            "first_word": first_block * config.block_words,
            "quota": least(
                zeroifnull("seats") * config.block_words, size * config.max_epochs
            ),
        }
    )


def _sampling_hash(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", "source", "text")


def _source_key() -> Column:
    return coalesce(concat(lit("="), "source"), lit(""))


def _position(pass_index: Column) -> Column:
    """Return a document's word offset from ``first_word`` on the given pass over its source."""
    return col("offset") + pass_index * col("source_size") - col("first_word")
