"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the corpus would prune nothing because its upper bitmaps would be saturated, so the top level is
stored as a table instead. Candidate texts are grouped into buckets (the `home` column). A bucket's signature is the
union of its texts' rarest shingles, each with a range of set sizes. Two buckets are compared only if their
signatures allow a match. Large buckets are split into tiles. Each task builds bitmap trees for a pair of tiles and
traverses them together (`signature_tree`).

Tasks never emit all matching pairs. They return each text's match count and one edge that keeps its group connected.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from windrow.llm.blocks import CorpusCounts, TextBlocks
from windrow.llm.columns import (
    NON_WHITESPACE_WORD,
    join_skewed_lookup,
    row_key,
    text_digest,
    temp_column_name,
)
from windrow.llm.components import connected_components
from windrow.llm.signature_tree import link_sets
from windrow.llm.texts import Texts, counts_to_offsets, segment_sums
from windrow.operators.skew import lookup_join, salted_join
from windrow.runtime import materialize, release

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TILE_SHINGLES = 1 << 18

# Fixed per-text overhead, in shingles, used when sizing tiles. It bounds the number of leaves per tree.
_LEAF_SHINGLES = 256
_SETS_SCHEMA = (
    "digest BINARY, doc_id LONG, copies LONG, size LONG, "
    "shared ARRAY<LONG>, long_prefix LONG, short_prefix LONG, home LONG"
)


def with_similarity_groups(
    docs: DataFrame,
    *,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `n_links` to every document.

    Each text is ASCII-lowercased and converted to a set of 64-bit hashes of `shingle_words` consecutive words.
    A shorter text yields one shingle. Two documents match if their Jaccard similarity is greater than or equal to
    `threshold`. `n_links` counts the other rows a document matches, and `component_id` is the smallest ID in its
    connected component. `tile_shingles` controls per-task memory and never affects the result.

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows match each other. Rows with null
    IDs match normally, but `component_id` is null only if the component has no other ID. Existing output columns
    are overwritten. Empty input produces empty output.
    """
    clusters = _cluster_texts(docs, threshold, shingle_words, tile_shingles).select(
        col("digest").alias("key"),
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "n_links",
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id").cast("long")
    )
    return join_skewed_lookup(
        docs, text_digest(), clusters, spread_by="doc_id"
    ).withColumn("component_id", component_id)


def drop_near_duplicates(
    docs: DataFrame, *, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate to one row per `with_similarity_groups` component. Columns are unchanged.

    Keeps the row with the smallest ID, breaking ties by text digest. Exact duplicate rows are reduced to one.
    Texts with no words match nothing, so they are retained.
    """
    clusters = _cluster_texts(docs, threshold, shingle_words, TILE_SHINGLES)
    representatives = clusters.filter("n_shingles > 0 AND digest = first.digest")
    blank_docs = docs.filter(
        ~coalesce(col("text").rlike(NON_WHITESPACE_WORD), lit(False))
    )
    retained_keys = representatives.select(
        row_key(col("first.doc_id"), col("digest"))
    ).union(blank_docs.select(row_key()))
    join_key = temp_column_name()
    return (
        docs.withColumn(join_key, row_key())
        .dropDuplicates([join_key])
        .join(retained_keys.toDF(join_key), join_key, "semi")
        .drop(join_key)
    )


def _cluster_texts(
    docs: DataFrame, threshold: float, shingle_words: int, tile_shingles: int
) -> DataFrame:
    """Return each distinct text's `digest`, `n_shingles`, `n_links` and component representative (`first`)."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    ranked = TextBlocks(docs).map_with_counts(
        lambda block: (_shingle_sets(block, shingle_words)[0], None),
        partial(_rank_shingles, width=shingle_words, threshold=exact_threshold),
        _SETS_SCHEMA,
        min_count=2,
        exact=False,
    )
    shingle_sets = materialize(ranked.withColumn("node", monotonically_increasing_id()))
    candidates = _with_cores(
        shingle_sets.filter("long_prefix > 0"), exact_threshold, tile_shingles
    )
    edges = materialize(
        _compare_tiles(candidates, exact_threshold, tile_shingles).union(
            _link_cores(candidates)
        )
    )
    match_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = when(
        col("size") > 0, col("copies") - 1 + coalesce("partners", lit(0))
    ).otherwise(0)
    texts = materialize(
        shingle_sets.join(
            connected_components(edges.select("node", "reaches")), "node", "left"
        )
        .join(match_counts, "node", "left")
        .select(
            "digest",
            "doc_id",
            "size",
            n_links.alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
    )
    representative = F.min(
        struct(col("doc_id").isNull().alias("last"), "doc_id", "digest")
    )
    representatives = materialize(
        texts.groupBy("root").agg(representative.alias("first"))
    )
    joined = salted_join(texts, representatives, "root", spread_by="digest")
    clusters = materialize(
        joined.selectExpr("digest", "size AS n_shingles", "n_links", "first")
    )
    release(shingle_sets, edges, texts, representatives)
    return clusters


def _shingle_sets(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingles, and the offsets that delimit the texts."""
    words = Texts.of(block["text"]).lower().words(NON_WHITESPACE_WORD)
    is_shingle_start = words.remaining() >= width
    is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
    shingles = words.shingles(width)[is_shingle_start]
    offsets = counts_to_offsets(is_shingle_start)[words.offsets]
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        counts_to_offsets(is_first_occurrence)[offsets],
    )


def _rank_shingles(
    block: pa.Table, counts: CorpusCounts, width: int, threshold: Fraction
) -> pa.Table:
    """List each text's shared shingles by ascending document frequency, or null if it has too few to match.

    Any matching pair has a shingle in both the smaller set's `short_prefix` and the other set's `long_prefix`.
    Frequencies are binned by powers of two so that near-duplicates usually get the same bucket key (`home`):
    the first shingle in the prefix's highest frequency bin.
    """
    shingles, offsets = _shingle_sets(block, width)
    doc_freqs = counts.of(shingles)
    sizes = np.diff(offsets)
    n_shared = segment_sums(doc_freqs > 0, offsets)

    def compute_prefix_lengths(overlap_ratio: Fraction) -> np.ndarray:
        min_overlap = -(-sizes * overlap_ratio.numerator // overlap_ratio.denominator)
        return np.clip(n_shared - min_overlap + 1, 0, n_shared)

    long_prefix = compute_prefix_lengths(threshold)
    bucket_keys = np.zeros(len(block), np.int64)
    ranked_shingles = [None] * len(block)
    for row in np.flatnonzero(long_prefix):
        shared_indices = offsets[row] + np.flatnonzero(
            doc_freqs[offsets[row] : offsets[row + 1]]
        )
        freq_bins = np.frexp(doc_freqs[shared_indices])[1]
        order = np.argsort(freq_bins, kind="stable")
        ranked_shingles[row] = shingles[shared_indices[order]].view(np.int64)
        bucket_keys[row] = ranked_shingles[row][
            np.count_nonzero(freq_bins < freq_bins[order[long_prefix[row] - 1]])
        ]
    return pa.table(
        {
            "digest": block["digest"],
            "doc_id": block["doc_id"],
            "copies": block["weight"],
            "size": sizes,
            "shared": pa.array(ranked_shingles, pa.list_(pa.int64())),
            "long_prefix": long_prefix,
            "short_prefix": compute_prefix_lengths(2 * threshold / (1 + threshold)),
            "home": bucket_keys,
        }
    )


def _with_cores(
    shingle_sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Flag the texts of a large group that are guaranteed to match as `in_core`, and move each core to one bucket.

    An oversized bucket's centroid is the set of shingles found in most of its texts. Two texts' overlaps with the
    centroid give a lower bound on their overlap with each other. All texts close enough to the same centroid
    therefore form a clique, which needs no pairwise comparisons regardless of its size.
    """
    oversized_buckets = _find_oversized_buckets(shingle_sets, tile_shingles)
    if oversized_buckets.isEmpty():
        return shingle_sets.withColumn("in_core", lit(False))
    bucket_shingles = _join_skewed_key(
        shingle_sets, oversized_buckets, "home"
    ).selectExpr("home AS hub", "n_texts", "explode(shared) AS home")
    majority_shingles = materialize(
        bucket_shingles.groupBy("hub", "n_texts", "home")
        .count()
        .filter("2 * count > n_texts")
    )
    centroid_assignments = majority_shingles.groupBy("home").agg(
        max_by("hub", struct("n_texts", "hub")).alias("hub")
    )
    centroids = majority_shingles.groupBy("hub").agg(
        collect_list("home").alias("centre")
    )
    overlap_bound = 2 * size(array_intersect("shared", "centre")).cast("long") - size(
        "centre"
    )
    is_near_centroid = (
        overlap_bound * threshold.denominator
        >= (2 * col("size") - overlap_bound) * threshold.numerator
    )
    return materialize(
        _join_skewed_key(
            _join_skewed_key(shingle_sets, centroid_assignments, "home", "left"),
            centroids,
            "hub",
            "left",
        )
        .withColumn("in_core", col("hub").isNotNull() & is_near_centroid)
        .withColumn(
            "home", when(col("in_core"), bitwise_not("hub")).otherwise(col("home"))
        )
        .drop("hub", "centre")
    )


def _link_cores(shingle_sets: DataFrame) -> DataFrame:
    """Return each core member's in-core match count (`partners`) and the core's smallest node (`reaches`)."""
    members = shingle_sets.filter("in_core")
    cores = members.groupBy("home").agg(
        F.sum("copies").alias("total"), F.min("node").alias("reaches")
    )
    return _join_skewed_key(members, cores, "home").selectExpr(
        "node", "total - copies AS partners", "reaches"
    )


def _find_oversized_buckets(shingle_sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return the buckets that exceed one tile, with their `n_texts` and required `n_tiles`."""
    n_tiles = ceil(F.sum(col("size") + _LEAF_SHINGLES) / tile_shingles)
    buckets = shingle_sets.groupBy("home").agg(
        count("*").alias("n_texts"), n_tiles.alias("n_tiles")
    )
    return materialize(buckets.filter("n_tiles > 1"))


def _join_skewed_key(
    shingle_sets: DataFrame, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join on `home` or `hub` with skew handling, since most texts may share one key value or have a null key."""
    return lookup_join(shingle_sets, table, on, how, spread_by="node")


def _compare_tiles(
    shingle_sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Compare candidate tile pairs, returning a match count (`partners`) and an edge (`reaches`) per text and pair."""
    exploded_prefix = posexplode(
        F.slice("shared", 1, col("long_prefix").cast("int"))
    ).alias("place", "shingle")
    prefixes = (
        _join_skewed_key(
            shingle_sets,
            _find_oversized_buckets(shingle_sets, tile_shingles),
            "home",
            "left",
        )
        .fillna({"n_tiles": 1})
        .withColumn("tile", xxhash64("home", pmod(xxhash64("digest"), "n_tiles")))
        .select("*", exploded_prefix)
        .withColumn("early", col("place") < col("short_prefix"))
    )
    signatures = prefixes.groupBy(
        "shingle", col("home").alias("other"), col("n_tiles").alias("n_others")
    ).agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        bool_or("early").alias("any_early"),
        count("*").alias("holders"),
    )
    smaller_size = least("size", "largest")
    larger_size = greatest("size", "smallest")
    other_tile = xxhash64("other", "part")
    tile_assignments = (
        salted_join(prefixes, signatures, "shingle", spread_by="node")
        .filter(
            "(early OR any_early) AND (home != other OR holders > 1 AND NOT in_core)"
        )
        .filter(
            smaller_size * threshold.denominator >= larger_size * threshold.numerator
        )
        .select("node", "tile", "other", "n_others")
        .distinct()
        .withColumn("part", explode(sequence(lit(0), col("n_others") - 1)))
        .select(
            "node",
            "tile",
            least("tile", other_tile).alias("low"),
            greatest("tile", other_tile).alias("high"),
        )
    )

    def compare_tile_pair(members: pa.Table) -> pa.Table:
        return _link_members(members, threshold)

    members = tile_assignments.join(
        shingle_sets.select("node", "size", "copies", "shared"), "node"
    )
    return members.groupBy("low", "high").applyInArrow(
        compare_tile_pair, "node LONG, partners LONG, reaches LONG"
    )


def _link_members(members: pa.Table, threshold: Fraction) -> pa.Table:
    nodes, tile_ids, sizes, copies = (
        members[name].to_numpy() for name in ("node", "tile", "size", "copies")
    )
    tiles = [
        np.flatnonzero(tile_ids == tile_id)
        for tile_id in {members["low"][0].as_py(), members["high"][0].as_py()}
    ]
    match_counts = np.zeros_like(nodes)
    components = np.arange(len(nodes))
    if all(map(len, tiles)):
        shared_shingles = members["shared"].combine_chunks()
        tokens = shared_shingles.flatten().to_numpy()
        counts = shared_shingles.value_lengths().to_numpy()
        match_counts, components = link_sets(
            tokens, counts, sizes, copies, tiles, threshold
        )
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, components, nodes)
    has_match = match_counts > 0
    return pa.table(
        {
            "node": nodes[has_match],
            "partners": match_counts[has_match],
            "reaches": min_nodes[components[has_match]],
        }
    )
