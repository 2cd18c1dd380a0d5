"""MinHash LSH clustering, shared by document and paragraph near-duplicate detection.

1. Sketch each text once and deduplicate texts with identical shingle sets into one node.
2. Pick a representative node (hub) for each LSH bucket. Buckets with the same hub form its
   neighbourhood. Every candidate pair falls in some neighbourhood, but each node is in only a few.
3. Partition neighbourhoods into blocks of bounded size. Each task estimates similarities within a
   block from the b-bit signatures, verifies likely matches on the full shingle sets, and returns
   only a spanning forest of the matches.
4. Resolve cross-block pairs in oversized neighbourhoods exactly with prefix and positional
   filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008),
   skipping pairs that are already connected or that share only boilerplate.

No step enumerates all pairs in a cluster, and no bucket is truncated.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airtrace.llm.batches import Columns, map_rows, run_starts, align_batches_to_groups
from airtrace.llm.minhash import DIGEST_COLUMNS, SKETCH_COLUMNS, MinHash
from airtrace.llm.words import WordBatch
from airtrace.operators.components import connected_components
from airtrace.operators.joins import (
    join_lookup,
    join_lookup_prefiltered,
    bloom_semi_join,
)
from airtrace.operators.kernels import register_module_by_value
from airtrace.scratch import Materializer

register_module_by_value(__name__)

TEXTS_PER_BLOCK = 256

# A text occupies one block slot per this many shingles, which bounds the block size in bytes.
_SHINGLES_PER_SLOT = 4096
_TEXT_JOIN_KEY = ["doc_id", "text_hash"]

# Splits (``doc_id``, ``text``) rows into the (``doc_id``, ``part``, ``text``) rows to compare.
TextSplitter = Callable[[DataFrame], DataFrame]


def group_similar(
    documents: DataFrame,
    splitter: TextSplitter,
    minhash: MinHash,
    store: Materializer,
    min_words: int = 0,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Cluster similar texts that have at least ``min_words`` words.

    Returns ``doc_id``, ``part``, ``size`` and ``first_doc_id`` for each text. ``size`` is the
    number of distinct shingles. ``first_doc_id`` is the smallest ``doc_id`` in the text's
    connected component, including its own. Texts with no words or a null id are never matched.
    The result depends on tables materialized by ``store``.
    """
    documents = documents.select(col("doc_id").cast("bigint"), "text")
    sketches = store(_compute_sketches(splitter(documents), minhash, min_words))
    valid_sketches = sketches.filter((col("size") > 0) & col("doc_id").isNotNull())
    duplicate_edges = store(_link_identical_shingle_sets(valid_sketches, store))
    nodes = join_lookup(
        valid_sketches, duplicate_edges.toDF("node", "original"), ["node"], "left"
    )
    bands = nodes.filter(col("original").isNull()).select(
        "node", explode("bands").alias("key")
    )
    members = store(
        _with_texts(
            _assign_bucket_hubs(bands, store), sketches, documents, splitter, store
        )
    )
    block_counts = store(_count_blocks(members, block_texts))
    edges = store(_verify_candidates(_assign_blocks(members, block_counts), minhash))
    if not block_counts.isEmpty():
        cross_block_edges = _link_across_blocks(
            members, block_counts, edges, minhash, store, block_texts
        )
        edges = edges.union(cross_block_edges)

    components = connected_components(edges.union(duplicate_edges), keep=store)
    texts = sketches.select("node", "doc_id", "part", "size")
    clustered = join_lookup(texts, components, ["node"], "left")
    min_doc_ids = (
        clustered.dropna(subset="component").groupBy("component").agg(F.min("doc_id"))
    )
    return join_lookup(
        clustered, min_doc_ids.toDF("component", "least"), ["component"], "left"
    ).select(
        "doc_id", "part", "size", coalesce("least", "doc_id").alias("first_doc_id")
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash, min_words: int) -> DataFrame:
    """Compute MinHash sketches and assign ``node`` ids, which are stable only once materialized."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = WordBatch(batch["text"])
            sketch = minhash.sketch(*words.shingle_sets(minhash.shingle_words))
            key_columns = {name: batch[name] for name in (*_TEXT_JOIN_KEY, "part")}
            filtered = pa.record_batch({**key_columns, **sketch}).filter(
                words.counts >= min_words
            )
            yield dict(zip(filtered.column_names, filtered.columns))

    schema = f"doc_id bigint, text_hash bigint, part int, {SKETCH_COLUMNS}"
    sketches = map_rows(_with_text_hash(texts), kernel, schema)
    return sketches.withColumn("node", monotonically_increasing_id())


def _link_identical_shingle_sets(sketches: DataFrame, store: Materializer) -> DataFrame:
    """Return an edge from each duplicate node to the lowest node id with the same shingle set."""
    nodes = sketches.select(*DIGEST_COLUMNS, col("node").alias("src"))
    groups = nodes.groupBy(*DIGEST_COLUMNS).agg(
        F.min("src").alias("dst"), count("*").alias("count")
    )
    duplicates = store(groups.filter(col("count") > 1).drop("count"))
    return (
        join_lookup_prefiltered(nodes, duplicates, DIGEST_COLUMNS)
        .filter("src != dst")
        .select("src", "dst")
    )


def _assign_bucket_hubs(bands: DataFrame, store: Materializer) -> DataFrame:
    """Return the ``hubs`` of each ``node`` that shares an LSH band ``key`` with another node.

    A bucket's hub is the member with the most collisions, so near duplicates of a text get the
    same hub in almost all of their buckets.
    """
    shared_buckets = store(bands.groupBy("key").count().filter(col("count") > 1))
    collisions = (
        F.sum(col("count") - 1).over(Window.partitionBy("node")).alias("collisions")
    )
    candidates = store(
        join_lookup_prefiltered(bands, shared_buckets, ["key"]).select(
            "key", "node", collisions
        )
    )
    hubs = candidates.groupBy("key").agg(
        F.max(struct("collisions", "node"))["node"].alias("hub")
    )
    hub_assignments = join_lookup(candidates, hubs, ["key"])
    return hub_assignments.groupBy("node").agg(collect_set("hub").alias("hubs"))


def _with_texts(
    hubs: DataFrame,
    sketches: DataFrame,
    documents: DataFrame,
    splitter: TextSplitter,
    store: Materializer,
) -> DataFrame:
    """Join in size, signature and text. Bloom filters prune non-candidates before the shuffle."""
    candidates = store(
        hubs.join(sketches.select("node", *_TEXT_JOIN_KEY, "size", "signature"), "node")
    )
    texts = _with_text_hash(
        splitter(bloom_semi_join(documents, candidates.select("doc_id")))
    )
    prefiltered = bloom_semi_join(texts.drop("part"), candidates.select(_TEXT_JOIN_KEY))
    return candidates.join(
        prefiltered.dropDuplicates(_TEXT_JOIN_KEY).hint("merge"), _TEXT_JOIN_KEY
    ).drop(*_TEXT_JOIN_KEY)


def _with_text_hash(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text_hash", xxhash64("text"))


def _slot_count() -> Column:
    return ceil(col("size") / _SHINGLES_PER_SLOT)


def _explode_hubs(members: DataFrame) -> DataFrame:
    return members.withColumn("hub", explode("hubs")).drop("hubs")


def _count_blocks(members: DataFrame, block_texts: int) -> DataFrame:
    """Return the number of ``blocks`` for each ``hub`` whose neighbourhood needs more than one."""
    num_blocks = ceil(F.sum(_slot_count()) / block_texts).alias("blocks")
    return (
        _explode_hubs(members).groupBy("hub").agg(num_blocks).filter(col("blocks") > 1)
    )


def _assign_blocks(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into blocks, replicating its hub to every block."""
    num_blocks = coalesce("blocks", lit(1))
    hashed_block = array(pmod(xxhash64("hub", "node"), num_blocks))
    block_ids = when(
        col("node") == col("hub"), sequence(lit(0), num_blocks - 1)
    ).otherwise(hashed_block)
    return (
        join_lookup(_explode_hubs(members), block_counts, ["hub"], "left")
        .withColumn("block", explode(block_ids))
        .withColumns({"tile": xxhash64("hub", "block"), "label": col("node")})
    )


def _link_across_blocks(
    members: DataFrame,
    block_counts: DataFrame,
    edges: DataFrame,
    minhash: MinHash,
    store: Materializer,
    block_texts: int,
) -> DataFrame:
    """Find cross-block edges between members of oversized neighbourhoods.

    Each member is labelled with its current connected component and re-bucketed by its rarest
    shingles. Only buckets with multiple labels are checked, and each uses its most frequent label
    as its hub.
    """
    multi_block_members = join_lookup(
        _explode_hubs(members.select("node", "hubs")), block_counts, ["hub"]
    )
    components = connected_components(edges, keep=store)
    labels = join_lookup(
        multi_block_members.select("node").distinct(), components, ["node"], "left"
    ).select("node", coalesce("component", "node").alias("label"))
    texts = members.drop("hubs")
    prefixes = _prefix_filter_shingles(
        join_lookup(texts, labels, ["node"]), minhash, store
    )
    buckets = (
        prefixes.groupBy("key", "label")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "label"))["label"].alias("hub"),
            count("*").alias("labels"),
        )
    )
    multi_label_prefixes = join_lookup(
        prefixes, store(buckets.filter("labels > 1")), ["key"]
    )
    hubs = multi_label_prefixes.groupBy("node", "label").agg(
        collect_set("hub").alias("hubs")
    )
    candidates = _explode_hubs(join_lookup(texts, store(hubs), ["node"]))
    return _verify_candidates(_build_block_pairs(candidates, block_texts), minhash)


def _prefix_filter_shingles(
    texts: DataFrame, minhash: MinHash, store: Materializer
) -> DataFrame:
    """Return each shingle (``key``) that could be the rarest one shared with a similar text.

    ``reach`` is an upper bound on the overlap of such a pair: that shingle plus the text's more
    frequent ones.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingles, offsets = WordBatch(batch["text"]).shingle_sets(
                minhash.shingle_words
            )
            shingle_sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            yield {"node": batch["node"], "label": batch["label"], "keys": shingle_sets}

    schema = "node bigint, label bigint, keys array<bigint>"
    shingle_sets = store(
        map_rows(texts.select("node", "label", "text"), kernel, schema)
    )
    shingles = shingle_sets.withColumn("size", size("keys")).select(
        "node", "label", "size", explode("keys").alias("key")
    )
    shared_shingles = store(shingles.groupBy("key").count().filter(col("count") > 1))
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "key")
    )
    prefixes = store(
        join_lookup_prefiltered(shingles, shared_shingles, ["key"])
        .select(*shingles.columns, max_overlap.cast("bigint").alias("reach"))
        .filter(100 * col("reach") >= minhash.percent * col("size").cast("bigint"))
    )
    min_sizes = prefixes.groupBy("key").agg(
        F.min("size").cast("bigint").alias("smallest")
    )
    scaled_min_overlap = minhash.percent * (col("size") + col("smallest"))
    return join_lookup(prefixes, min_sizes, ["key"]).filter(
        (100 + minhash.percent) * col("reach") >= scaled_min_overlap
    )


def _build_block_pairs(members: DataFrame, block_texts: int) -> DataFrame:
    """Pair up the blocks of each neighbourhood, skipping pairs both connected to the hub."""
    in_hub_component = col("label") == col("hub")
    block_counts = members.groupBy("hub").agg(
        ceil(F.sum(when(~in_hub_component, _slot_count())) / block_texts).alias("open"),
        ceil(F.sum(when(in_hub_component, _slot_count())) / block_texts).alias(
            "closed"
        ),
    )
    node_hash = xxhash64("node")
    unlinked_blocks = col("open")
    linked_blocks = col("closed")
    block = when(in_hub_component, unlinked_blocks + pmod(node_hash, linked_blocks))
    blocks_to_compare = when(in_hub_component, unlinked_blocks).otherwise(
        unlinked_blocks + linked_blocks
    )
    return (
        join_lookup(members, block_counts, ["hub"])
        .withColumn("block", block.otherwise(pmod(node_hash, unlinked_blocks)))
        .withColumn("other", explode(sequence(lit(0), blocks_to_compare - 1)))
        .filter(col("block") != col("other"))
        .withColumn("tile", xxhash64("hub", sort_array(array("block", "other"))))
    )


def _verify_candidates(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (``src``, ``dst``) edges between the labels of similar texts in the same ``tile``."""
    candidates = tiles.select("tile", "label", "signature", "text")
    sorted_df = candidates.repartition("tile").sortWithinPartitions("tile")
    return map_rows(sorted_df, partial(_link_tiles, minhash), "src bigint, dst bigint")


def _link_tiles(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    min_estimate = minhash.least_estimate
    for batch in align_batches_to_groups(batches, "tile"):
        shingles, offsets = WordBatch(batch["text"]).shingle_sets(minhash.shingle_words)
        shingle_sets = [
            shingles[start:end] for start, end in pairwise(offsets.tolist())
        ]
        labels = batch["label"].to_numpy()
        signatures = minhash.unpack(batch["signature"])
        forest = _UnionFind()
        for start, end in pairwise(
            [*run_starts(batch["tile"].to_numpy()).tolist(), len(batch)]
        ):
            tile_signatures = signatures[:, :, start:end]
            tile_labels = labels[start:end]
            estimates = minhash.estimate(
                tile_signatures[..., None], tile_signatures[:, :, None]
            )
            left, right = np.nonzero(
                (estimates >= min_estimate) & (tile_labels[:, None] < tile_labels)
            )
            order = np.argsort(-estimates[left, right])
            pairs = np.array(
                [start + left, start + right, tile_labels[left], tile_labels[right]]
            )
            for i, j, src, dst in pairs[:, order].T.tolist():
                if forest.root(src) != forest.root(dst) and _is_similar(
                    shingle_sets[i], shingle_sets[j], minhash
                ):
                    forest.join(src, dst)
        yield {"src": list(forest.parents), "dst": list(forest.parents.values())}


def _is_similar(left: np.ndarray, right: np.ndarray, minhash: MinHash) -> bool:
    overlap = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return minhash.is_similar(overlap, len(left), len(right))


class _UnionFind:
    """Disjoint sets of labels. The child-to-parent edges form a spanning tree of each set."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def root(self, label: int) -> int:
        parents = self.parents
        while label in parents:
            parent = parents[label]
            parents[label] = label = parents.get(parent, parent)
        return label

    def join(self, left: int, right: int) -> None:
        self.parents[self.root(right)] = self.root(left)
