"""Near-duplicate clustering using MinHash LSH buckets and star-shaped candidate graphs.

Documents with identical shingle sets collapse into one node. Bucket members are compared with a single centre instead
of pairwise, and every candidate edge is verified against the full shingle sets.

A single star can miss an edge between two non-centre members, so buckets that still span multiple components get an
exact search with prefix filtering (Xiao et al., 2008): two similar sets share one of their rarest shingles, and the
number of shingles after it bounds their overlap. Those shingles define new buckets, which are processed with more stars
until no edge can be missing. Sets that only share boilerplate are pruned at this stage without being compared.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    first,
    row_number,
    struct,
)

from placeflow.llm.batches import (
    Batches,
    map_batches,
    matrix_to_list_array,
    text_batches,
)
from placeflow.llm.frames import broadcast_if_small, keep_ids, select_texts
from placeflow.llm.minhash import MinHash
from placeflow.operators.components import connected_components
from placeflow.operators.dedupe import first_per_key, top_n_per_key
from placeflow.operators.reuse import materialize
from placeflow.operators.skew import salted_join

# Number of new centres per unresolved bucket in the first pass, and the growth factor for each later pass.
CENTRE_GROWTH = 16
# Above this limit, Spark no longer selects a bucket's centres map-side. Later passes handle the remaining members.
MAX_CENTRES_PER_PASS = 1000


def find_near_duplicates(
    documents: DataFrame, percent: int = 75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Cluster near-duplicates and return (`doc_id`, `n_shingles`, `component_id`, `kept`) for each document.

    Documents match if the Jaccard similarity of their shingle sets is at least `percent`. The smallest `doc_id` in a
    component is its `component_id` and is marked `kept`. Text is tokenized on ASCII whitespace, with A-Z lowercased.
    Text that is null or has no words has no shingles and matches nothing. Long text is not truncated, and duplicate
    rows get the same result. Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    schema = "doc_id bigint, size bigint, digest binary, buckets array<bigint>"
    sketches = materialize(
        map_batches(select_texts(documents), _sketch, schema, minhash=minhash)
    )
    nodes = materialize(
        sketches.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("node"), first("buckets").alias("buckets"))
    )
    members = materialize(_candidate_buckets(nodes))
    sets = _build_shingle_sets(
        documents, materialize(members.select("node").distinct()), minhash
    )
    digest_components = _with_component(
        nodes.select("digest", "node"), _connected_components(members, sets, percent)
    )
    labelled = salted_join(
        sketches.drop("buckets"),
        digest_components,
        ["digest"],
        "left",
        salt_by="doc_id",
    )
    component = coalesce("component", "doc_id")
    return labelled.select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def _candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return (`bucket`, `node`, `size`) for buckets with more than one node."""
    members = nodes.select(explode("buckets").alias("bucket"), "node", "size")
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return salted_join(
        members,
        shared_buckets.hint("shuffle_hash"),
        ["bucket"],
        "left_semi",
        salt_by="node",
    )


def _build_shingle_sets(
    documents: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return one (`node`, `shingles`) row per node, even if `documents` has duplicate rows."""
    texts = keep_ids(select_texts(documents), nodes)
    sets = materialize(
        map_batches(
            texts, _pack_shingle_sets, "node bigint, shingles binary", minhash=minhash
        )
    )
    return (
        sets
        if sets.count() == nodes.count()
        else materialize(first_per_key(sets, ["node"], ["shingles"]))
    )


def _connected_components(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return (`node`, `root`) for every node connected to a node with a smaller id."""
    # The smallest set is the best centre: sets that match because of a shared passage all match it too.
    centres = members.groupBy("bucket").agg(
        F.min(struct("size", "node")).alias("first")
    )
    leaves = salted_join(members, centres, ["bucket"], salt_by="node").filter(
        "node != first.node"
    )
    edges = leaves.filter(100 * col("first.size") >= percent * col("size")).selectExpr(
        "first.node centre", "node"
    )
    verified_edges = _confirmed(edges, sets, percent)
    roots = connected_components(verified_edges, verified_edges.count())
    members = _unresolved_members(
        leaves.selectExpr(
            "bucket", "node", "size", f"size * 100 div {percent} as reach"
        ),
        roots,
    )
    if not members.isEmpty():
        members = _unresolved_members(
            _prefix_buckets(_filter_shingle_sets(sets, members, "node"), percent), roots
        )
    for iteration in count(1):
        if members.isEmpty():
            return roots
        edges, members = _next_star_edges(
            members, min(CENTRE_GROWTH**iteration, MAX_CENTRES_PER_PASS)
        )
        verified_edges = _confirmed(edges, sets, percent)
        if not verified_edges.isEmpty():
            verified_edges = verified_edges.union(roots)
            roots = connected_components(verified_edges, verified_edges.count())
        members = _unresolved_members(members, roots)


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = rows.join(broadcast_if_small(roots), "node", "left")
    return labelled.withColumn("component", coalesce("root", "node")).drop("root")


def _unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members that could still match another component in their bucket, with the bucket's `largest` component.

    `reach` is the maximum size of a set that the member can match through that bucket.
    """
    members = materialize(_with_component(members, roots))
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("nodes"),
        F.min("size").alias("least"),
        F.max("reach").alias("farthest"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.max(struct("nodes", "component"))["component"].alias("largest"),
        F.min("least").alias("least"),
        F.max("farthest").alias("farthest"),
    )
    candidates = salted_join(
        members, bucket_stats.filter("components > 1"), ["bucket"], salt_by="node"
    )
    return materialize(
        candidates.filter("reach >= least and size <= farthest").select(
            *members.columns, "largest"
        )
    )


def _prefix_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Bucket each set by its prefix shingles: those that could be the rarest one it shares with a similar set."""
    shingles = materialize(
        map_batches(sets, _explode_shingles, "node bigint, size bigint, bucket bigint")
    )
    shared_shingles = shingles.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    ranked = salted_join(shingles, shared_shingles, ["bucket"], salt_by="node")
    ranked = ranked.withColumn("overlap", row_number().over(frequency_window))
    prefixes = ranked.filter(f"100L * overlap >= {percent} * size")
    return prefixes.selectExpr(
        "bucket",
        "node",
        "size",
        f"overlap * {100 + percent}L div {percent} - size as reach",
    )


def _next_star_edges(
    members: DataFrame, centres_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Select new centres and return their candidate edges along with the remaining members.

    Every cross-component pair has an endpoint outside the bucket's largest component, so centres are chosen from those
    nodes. One member of the largest component is also chosen, because it often matches all of them in a single pass.
    """
    flagged = members.withColumn("outside", col("component") != col("largest"))
    centre_order = [desc(col("reach") / col("size")), "node"]
    centres = top_n_per_key(
        flagged, ["bucket", "outside"], centre_order, centres_per_bucket, "place"
    )
    centres = centres.filter("outside or place = 1")
    centre_structs = centres.select(
        "bucket", struct("node", "component", "size", "reach").alias("other")
    )
    pairs = salted_join(members, centre_structs, ["bucket"], salt_by="node")
    candidates = pairs.filter(
        "component != other.component and size <= other.reach and other.size <= reach"
    )
    remaining = members.join(centres, ["bucket", "node"], "left_anti")
    return candidates.selectExpr("other.node centre", "node"), remaining.select(
        "bucket", "node", "size", "reach"
    )


def _confirmed(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the distinct (`centre`, `node`) edges whose exact Jaccard similarity meets the threshold."""
    edges = materialize(edges.distinct())
    if edges.isEmpty():
        return edges
    centres = _filter_shingle_sets(sets, edges, "centre").toDF(
        "centre", "centre_shingles"
    )
    leaves = edges.join(_filter_shingle_sets(sets, edges, "node"), "node")
    pairs = salted_join(leaves, centres, ["centre"], salt_by="node", like=edges)
    return materialize(
        map_batches(
            pairs, _filter_similar_pairs, "centre bigint, node bigint", percent=percent
        )
    )


def _filter_shingle_sets(
    sets: DataFrame, materialized_df: DataFrame, column: str
) -> DataFrame:
    """Filter `sets` to the nodes in `column`, broadcasting a small node list to avoid shuffling the sets."""
    return sets.join(
        broadcast_if_small(
            materialized_df.select(col(column).alias("node")).distinct()
        ),
        "node",
        "left_semi",
    )


def _sketch(batches: Batches, minhash: MinHash) -> Batches:
    for batch in text_batches(batches):
        sets = list(minhash.shingle_sets(batch["text"]))
        signatures = np.zeros((len(sets), minhash.bins), np.uint64)
        for row, shingles in enumerate(sets):
            if len(shingles):
                signatures[row] = minhash.signature(shingles)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "buckets": matrix_to_list_array(minhash.band_keys(signatures)),
            }
        )


def _pack_shingle_sets(batches: Batches, minhash: MinHash) -> Batches:
    for batch in text_batches(batches):
        packed = [
            shingles.tobytes() for shingles in minhash.shingle_sets(batch["text"])
        ]
        yield pa.record_batch({"node": batch["doc_id"], "shingles": packed})


def _explode_shingles(batches: Batches) -> Batches:
    for batch in text_batches(batches, column="shingles"):
        packed = batch["shingles"].to_pylist()
        sizes = np.array([len(shingles) // 8 for shingles in packed])
        shingles = np.frombuffer(b"".join(packed), np.int64)
        columns = [np.repeat(batch["node"], sizes), np.repeat(sizes, sizes), shingles]
        yield pa.record_batch(columns, ["node", "size", "bucket"])


def _filter_similar_pairs(batches: Batches, percent: int) -> Batches:
    for batch in batches:
        is_similar = []
        for node_shingles, centre_shingles in zip(
            batch["shingles"], batch["centre_shingles"]
        ):
            merged = np.sort(
                np.frombuffer(
                    node_shingles.as_py() + centre_shingles.as_py(), np.uint64
                )
            )
            overlap = np.count_nonzero(merged[1:] == merged[:-1])
            is_similar.append(100 * overlap >= percent * (len(merged) - overlap))
        yield batch.select(["centre", "node"]).filter(pa.array(is_similar, pa.bool_()))
