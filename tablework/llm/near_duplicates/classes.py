"""Cluster near-duplicate documents.

Two texts match if their edit similarity, ``1 - word edit distance / word count of the longer text``, meets a threshold
and they share at least a third of their distinct word trigrams. The trigram check prevents unrelated texts padded with
the same repeated filler from matching. A cluster (a "class" in the output) is a connected component of the match graph.
None of the four steps does an all-pairs comparison within a group:

1. Deduplicate identical texts into one node, and bucket the nodes by Order MinHash sketch.
2. Align each node with the few bucket leaders it shares the most sketches with, and with the other member of any
   two-node bucket. This connects a group of near-duplicates of any size.
3. Run the exact search in :mod:`.segments` on the members of larger buckets that still span several clusters, since
   they may contain more matches. No bucket is capped, so no match within a bucket is lost.
4. Compute the connected components of the match graph.

Per-key aggregates are materialized before being joined back, so Spark can split a skewed join on a hot bucket or cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.llm.frames import (
    Materializer,
    intermediate_tables,
    materialize,
    text_or_empty,
    with_batch_columns,
)
from tablework.llm.near_duplicates.alignment import (
    max_edit_distance,
    are_near_duplicates,
)
from tablework.llm.near_duplicates.components import component_roots
from tablework.llm.near_duplicates.segments import find_cross_class_candidates
from tablework.llm.near_duplicates.sketches import OrderMinHash
from tablework.operators.ordering import first_per_key
from tablework.session import repartition_small_scan

SIMILARITY_THRESHOLD = 0.8

_MAX_LEADERS_PER_NODE = 3
_SKETCH_BATCH_BYTES = 2**18
_ALIGNMENT_BATCH_BYTES = 2**21


def near_duplicate_classes(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    sketcher: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``class_id`` (its cluster's minimum id) and ``class_size`` (its cluster's row count).

    Texts are compared in full, at any length, using only their words. Null and empty texts have no words and form one
    cluster. Duplicate input rows each produce an output row. Ids may be null or non-unique; a cluster with only null
    ids has a null ``class_id``. Other columns are not read. Empty input produces empty output.
    """
    rows = _with_digests(docs, id_column, text_column)
    nodes = _cluster_texts(rows, similarity, sketcher)
    cluster_stats = nodes.groupBy("root").agg(
        F.min("id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    clusters = nodes.join(materialize(cluster_stats, "classes"), "root").select(
        "digest", "class_id", "class_size"
    )
    return rows.join(clusters, "digest", "left").select(
        F.col("id").alias(id_column), "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    sketcher: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_classes` cluster: the one with the smallest id, nulls last.

    Ties on id are broken by row content. All columns are returned unchanged.
    """
    rows = _with_digests(docs, id_column, text_column)
    canonical = first_per_key(
        _cluster_texts(rows, similarity, sketcher),
        ["root"],
        [F.asc_nulls_last("id"), "digest"],
    )
    canonical_rows = rows.select(_row_key(), "row").join(
        canonical.select(_row_key()), "key", "semi"
    )
    return first_per_key(
        canonical_rows, ["key"], [F.xxhash64(F.to_json("row"))]
    ).select("row.*")


def _with_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    rows = docs.select(
        F.col(id_column), text_or_empty(text_column), F.struct("*")
    ).toDF("id", "text", "row")
    return rows.withColumn("digest", F.substring(F.unhex(F.sha2("text", 256)), 1, 16))


def _row_key() -> Column:
    """Build a join key that finds a node's row without collecting its duplicates. The struct makes it null-safe."""
    return F.struct("id", "digest").alias("key")


def _cluster_texts(
    rows: DataFrame, similarity: float, sketcher: OrderMinHash
) -> DataFrame:
    """Return each distinct text's ``digest``, minimum ``id``, row count (``copies``) and cluster ``root``."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"A similarity lies above 0 and at most at 1, not at {similarity}."
        )
    with intermediate_tables() as materializer:
        nodes = materializer(_sketch_texts(rows, sketcher), "distinct-texts")
        members = materializer(_bucket_members(nodes, materializer), "bucket-members")
        texts = materializer(
            _lookup_texts(nodes.join(members.select("node").distinct(), "node"), rows),
            "candidate-texts",
        )
        roots = component_roots(
            materializer(
                _verify_candidate_pairs(
                    _leader_candidate_pairs(members), texts, similarity
                ),
                "links",
            )
        )

        unresolved = materializer(
            texts.join(
                _nodes_in_unresolved_buckets(members, roots, materializer), "node"
            ),
            "unsettled-texts",
        )
        if not unresolved.isEmpty():
            new_edges = _verify_candidate_pairs(
                find_cross_class_candidates(unresolved, similarity, materializer),
                unresolved,
                similarity,
            )
            roots = component_roots(materializer(new_edges, "links").union(roots))
        return materialize(
            _with_roots(nodes, roots).select("digest", "id", "copies", "root"),
            "classified-texts",
        )


def _sketch_texts(rows: DataFrame, sketcher: OrderMinHash) -> DataFrame:
    """Sketch and deduplicate texts. Node ids follow digest order, which is independent of partitioning."""
    schema = "n_words bigint, sketches array<bigint>"
    sketched = with_batch_columns(
        repartition_small_scan(rows),
        [F.col("text")],
        sketcher.sketch,
        schema,
        _SKETCH_BATCH_BYTES,
    )
    texts = sketched.groupBy("digest", "n_words", "sketches").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return texts.orderBy("digest").withColumn("node", F.monotonically_increasing_id())


def _bucket_members(nodes: DataFrame, materializer: Materializer) -> DataFrame:
    """Return ``sketch``, ``node``, ``leader`` and ``size`` for each member of a bucket with more than one node."""
    postings = nodes.select(F.explode("sketches").alias("sketch"), "node")
    buckets = postings.groupBy("sketch").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    return postings.join(
        materializer(buckets.filter("size > 1"), "buckets").hint("merge"), "sketch"
    )


def _lookup_texts(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    node_keys = nodes.select(_row_key(), "node", "n_words").hint("merge")
    return (
        rows.select(_row_key(), "text")
        .join(node_keys, "key")
        .dropDuplicates(["key"])
        .drop("key")
    )


def _leader_candidate_pairs(members: DataFrame) -> DataFrame:
    by_pair = members.filter("node <> leader").groupBy(
        "node", F.col("leader").alias("other")
    )
    pairs = by_pair.agg(
        F.count("*").alias("common_sketches"), F.min("size").alias("size")
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("common_sketches"), "other")
    )
    return (
        pairs.withColumn("turn", rank)
        .filter(f"turn <= {_MAX_LEADERS_PER_NODE} or size = 2")
        .select("node", "other")
    )


def _nodes_in_unresolved_buckets(
    members: DataFrame, roots: DataFrame, materializer: Materializer
) -> DataFrame:
    large_bucket_members = materializer(
        _with_roots(members.filter("size > 2").select("sketch", "node"), roots),
        "crowded-buckets",
    )
    bucket_status = large_bucket_members.groupBy("sketch").agg(
        (F.min("root") < F.max("root")).alias("unsettled")
    )
    unresolved = materializer(bucket_status.filter("unsettled"), "unsettled-buckets")
    return (
        large_bucket_members.join(unresolved, "sketch", "semi")
        .select("node", "root")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return the (``node``, ``other``) pairs that alignment confirms as near-duplicates.

    ``other`` can be a hot key. It is joined last, when Spark can use the row sizes to decide how to split the skew.
    """
    node_texts = texts.select("node", "n_words", "text").hint("merge")
    text_pairs = pairs.join(node_texts, "node").join(
        node_texts.toDF("other", "other_words", "other_text"), "other"
    )
    max_edits = max_edit_distance(F.greatest("n_words", "other_words"), similarity)
    compared = with_batch_columns(
        text_pairs.filter(F.abs(F.col("n_words") - F.col("other_words")) <= max_edits),
        [F.col("text"), F.col("other_text"), max_edits],
        lambda left, right, edit_limits: [
            are_near_duplicates(left, right, edit_limits.to_numpy())
        ],
        "similar boolean",
        _ALIGNMENT_BATCH_BYTES,
    )
    return compared.filter("similar").select("node", "other")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
