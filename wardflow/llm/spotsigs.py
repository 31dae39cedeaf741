"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

Stopwords such as "the" are common in prose but rare in menus, lists or banners. A *spot signature* is such an
anchor word plus the chain of content words that follows it, and a text's fingerprint is the set of its signatures.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    ln,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardflow.functions.columns import ColumnOrName
from wardflow.llm.batches import (
    SLICE_ITEMS,
    sizes_to_offsets,
    to_list_array,
    map_slices,
    get_offsets,
    spans,
    whole_text,
)
from wardflow.llm.words import WordBatch
from wardflow.operators.graph import connected_components
from wardflow.operators.joins import lookup_join
from wardflow.session import materialize_as_table

# Articles, auxiliary verbs and the most common conjunctions and prepositions of English, German, French and Spanish.
STOPWORDS = frozenset("""
    a an and are be been can did do for had has have in is of that the there this to was were will with
    das dem den der die ein eine hat ist mit nicht sind und von war wird zu
    au dans de des du est et la le les pour que qui sont un une
    con del el en es las los por se una y
    """.split())

# The 64-bit FNV prime.
_CHAIN_HASH_MULTIPLIER = np.uint64(0x100000001B3)
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature parameters.

    A chain consists of every ``spot_distance``-th content word after an anchor, up to ``chain_length`` words.
    """

    anchors: frozenset[str] = STOPWORDS
    chain_length: int = 3
    spot_distance: int = 1


def fingerprint(
    text: ColumnOrName, config: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Return the distinct 64-bit signatures of the full text in ascending order, ignoring case and punctuation.

    Chains are truncated at the end of the text. If a text has no chains, every word is used as an anchor, so the
    fingerprint is empty only for texts without words, such as empty or null ones.
    """
    return map_slices(
        whole_text(text),
        lambda texts: _compute_signatures(WordBatch.of(texts), config),
        "array<long>",
    )


def compute_fingerprints(
    texts: Sequence[ColumnOrName], config: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Return an array with the :func:`fingerprint` of each of the given text columns.

    Separate calls would each occupy a Python worker in every task. This uses one worker for all columns and
    deduplicates texts that repeat in nearby rows, as they do in a table of pairs.
    """

    def fingerprint_batch(rows: pa.Array) -> pa.Array:
        encoded = rows.flatten().dictionary_encode()
        slices = (
            encoded.dictionary[start:stop]
            for start, stop in spans(get_offsets(encoded.dictionary), SLICE_ITEMS)
        )
        fingerprints = pa.concat_arrays(
            [
                _compute_signatures(WordBatch.of(distinct_texts), config)
                for distinct_texts in slices
            ]
        )
        return to_list_array(fingerprints.take(encoded.indices), get_offsets(rows))

    return map_slices(
        array(*map(whole_text, texts)), fingerprint_batch, "array<array<long>>"
    )


def _compute_signatures(words: WordBatch, config: SpotSigsConfig) -> pa.ListArray:
    hashes = np.fromiter(
        (xxh64_intdigest(word.encode()) for word in words.distinct), np.uint64
    )[words.indices]
    is_anchor = np.fromiter(map(config.anchors.__contains__, words.distinct), bool)[
        words.indices
    ]
    content_hashes = hashes[~is_anchor]
    content_offsets = sizes_to_offsets(~is_anchor)
    chain_start = content_offsets[1:] + config.spot_distance - 1
    content_end = content_offsets[words.bounds[1:]][words.texts]

    is_spot = is_anchor & (chain_start < content_end)
    has_spots = np.diff(sizes_to_offsets(is_spot)[words.bounds]) > 0
    spots = np.flatnonzero(is_spot | ~has_spots[words.texts])
    signatures = hashes[spots]
    chain_pos = chain_start[spots]
    content_end = content_end[spots]
    for _ in range(config.chain_length):
        in_bounds = chain_pos < content_end
        signatures[in_bounds] = (
            signatures[in_bounds] * _CHAIN_HASH_MULTIPLIER
            + content_hashes[chain_pos[in_bounds]]
        )
        chain_pos += config.spot_distance

    signatures_by_text = np.split(
        signatures.view(np.int64), np.searchsorted(spots, words.bounds[1:-1])
    )
    sets = [np.unique(text_signatures) for text_signatures in signatures_by_text]
    return to_list_array(
        np.concatenate(sets),
        sizes_to_offsets([len(signature_set) for signature_set in sets]),
    )


def jaccard_similarity(
    left: ColumnOrName, right: ColumnOrName, at_least: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    The ratio of their sizes is an upper bound on the similarity. If that ratio is below ``at_least``,
    the intersection is skipped and the result is 0.
    """
    min_size = least(size(left), size(right))
    max_size = greatest(size(left), size(right))
    overlap = size(array_intersect(left, right))
    short_circuit = when(max_size == 0, 1.0).when(min_size / max_size < at_least, 0.0)
    return short_circuit.otherwise(overlap / (min_size + max_size - overlap))


def cluster_similar_documents(
    docs: DataFrame, threshold: float = 0.8, config: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id``, the minimum id in the document's cluster, for each row of ``docs``.

    Clusters are the connected components of pairs with a Jaccard similarity of at least ``threshold``, with no false
    negatives. Bucket members are first compared with the bucket's centre, the member with the fewest rarer
    signatures, which merges even a very large group of near-duplicates in linear work. Members of different clusters
    are then compared if their lengths and their counts of rarer signatures allow them to reach the threshold.
    Texts without words form a single cluster. ``class_id`` is null if every id in the cluster is null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    fingerprints = docs.select(
        "doc_id", fingerprint("text", config).alias("signatures")
    )
    fingerprints = materialize_as_table(
        fingerprints.withColumn("digest", sha2(col("signatures").cast("string"), 256))
    )
    sets = fingerprints.groupBy("digest").agg(
        first("signatures").alias("signatures"), F.min("doc_id").alias("doc_id")
    )
    sets = materialize_as_table(sets.withColumn("node", monotonically_increasing_id()))
    members = materialize_as_table(_buckets(sets, threshold))

    edges = _verified(_pair_with_bucket_centres(members, threshold), sets, threshold)
    edges = edges.union(
        _verified(
            _find_cross_cluster_pairs(_assign_clusters(members, edges), threshold),
            sets,
            threshold,
        )
    )

    clusters = _assign_clusters(sets.drop("signatures"), edges)
    cluster_ids = clusters.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    cluster_lookup = lookup_join(clusters, cluster_ids, ["class"]).select(
        "digest", "class_id"
    )
    return lookup_join(fingerprints, cluster_lookup, ["digest"]).select(
        "doc_id", "class_id"
    )


def _buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``node``, ``bucket`` and ``shape`` rows such that similar sets share at least one bucket.

    Sets are partitioned by length so that similar sets fall in the same or adjacent partitions. Prefix filtering
    indexes only a set's rarest signatures, just enough that a set sharing none of them cannot reach the threshold.
    ``shape`` holds the set's ``length`` and ``rest``, the number of its signatures no rarer than the bucket's signature.
    """
    postings = sets.selectExpr(
        "node", "size(signatures) AS length", "explode(signatures) AS signature"
    )
    frequencies = postings.groupBy("signature").agg(count("*").alias("frequency"))
    rarity_rank = row_number().over(
        Window.partitionBy("node").orderBy("frequency", "signature")
    )
    max_unmatched = col("length") - ceil(col("length") * threshold - _EPSILON)
    length_partition = floor(ln("length") / (_EPSILON - math.log(threshold)))
    return (
        lookup_join(postings, frequencies, ["signature"])
        .withColumn("rarity", rarity_rank)
        .filter((col("rarity") <= max_unmatched + 1) & (col("frequency") > 1))
        .withColumn("partition", explode(array(length_partition, length_partition + 1)))
        .withColumn("shape", expr("struct(length, length - rarity + 1 AS rest)"))
        .select("node", xxhash64("partition", "signature").alias("bucket"), "shape")
    )


def _may_reach_threshold(threshold: float) -> Column:
    """Return a positional filter that checks whether sets with ``shape`` and ``other_shape`` can reach the threshold.

    It assumes the sets share no signature rarer than the bucket's, so similar sets always pass in the bucket
    of their rarest shared signature.
    """
    max_overlap = least("shape.rest", "other_shape.rest")
    return max_overlap >= (
        col("shape.length") + col("other_shape.length") - max_overlap
    ) * (threshold - _EPSILON)


def _pair_with_bucket_centres(members: DataFrame, threshold: float) -> DataFrame:
    centre = expr("min(struct(shape.length - shape.rest AS rarer, node, shape))")
    centres = members.groupBy("bucket").agg(
        centre["node"].alias("b"), centre["shape"].alias("other_shape")
    )
    return (
        lookup_join(members, centres, ["bucket"])
        .filter(_may_reach_threshold(threshold))
        .selectExpr("node AS a", "b")
    )


def _assign_clusters(df: DataFrame, edges: DataFrame) -> DataFrame:
    joined = df.join(connected_components(edges), "node", "left")
    return joined.withColumn("class", coalesce("component", "node")).drop("component")


def _find_cross_cluster_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that share a bucket, belong to different clusters and pass the positional filter.

    The joins expand each bucket to its shapes, then to their clusters, and only then to members. This avoids
    generating pairs within a cluster, or between texts that share a passage but otherwise differ too much.
    """
    left_keys = ["bucket", "shape", "class"]
    right_keys = ["bucket", "other_shape", "other_class"]
    groups = materialize_as_table(members.select(left_keys).distinct())
    mixed_buckets = (
        groups.groupBy("bucket")
        .agg(expr("min(class) < max(class) AS is_mixed"))
        .filter("is_mixed")
    )
    groups = materialize_as_table(
        lookup_join(groups, mixed_buckets, ["bucket"], "left_semi")
    )
    right_groups = groups.toDF(*right_keys)

    candidates = lookup_join(
        groups, right_groups.drop("other_class").distinct(), ["bucket"], "inner"
    ).filter(_may_reach_threshold(threshold))
    candidates = candidates.join(right_groups, ["bucket", "other_shape"]).filter(
        "class < other_class"
    )
    nodes = members.select("node", *left_keys)
    return (
        candidates.join(nodes.toDF("a", *left_keys), left_keys)
        .join(nodes.toDF("b", *right_keys), right_keys)
        .select("a", "b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    pairs = pairs.filter("a != b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(
            sets.selectExpr(f"node AS {side}", f"signatures AS of_{side}"), side
        )
    return materialize_as_table(
        pairs.filter(jaccard_similarity("of_a", "of_b", threshold) >= threshold).select(
            "a", "b"
        )
    )
