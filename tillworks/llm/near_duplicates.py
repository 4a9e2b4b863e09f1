"""Near-duplicate document detection and removal.

Exact duplicates are collapsed into a single *node*. ``tillworks.llm.hamming_join`` groups nodes with close MinHash
signatures into cells of bounded size, where candidate pairs are verified on their full shingle sets. Each duplicate
group is a connected component of the resulting similarity graph, and may contain a third of the corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    map_batched_groups,
    sanitize_utf8,
    apply_text_udf,
    text_slices,
)
from tillworks.llm.corpus import fingerprint, unique_column_name
from tillworks.llm.crowds import build_candidate_tiles
from tillworks.llm.hamming_join import (
    find_close_pairs,
    assign_initial_cells,
    build_cross_cells,
    find_shared_buckets,
    find_unresolved_buckets,
)
from tillworks.llm.minhash import MinHash
from tillworks.operators.components import connected_components
from tillworks.operators.skew import find_hot_keys, lookup_join, salted_join
from tillworks.scratch import written

MAX_CELL_NODES = 256


def near_duplicate_groups(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    scheme: MinHash = MinHash(),
    cell_nodes: int = MAX_CELL_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Matches are verified on full shingle sets and grouped transitively. Null or blank text never matches. Rows with
    duplicate ids are each matched on their own text. A row with a null id can connect other rows, but is kept only
    if every id in its component is null. Other columns are ignored.
    """
    components = _assign_components(documents, doc_id, text, scheme, cell_nodes)
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return components.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    scheme: MinHash = MinHash(),
    cell_nodes: int = MAX_CELL_NODES,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each of the ``near_duplicate_groups``, preserving all columns."""
    key_col = unique_column_name(documents, "row")
    representative_keys = (
        _assign_components(documents, doc_id, text, scheme, cell_nodes)
        .select(F.col("chosen").alias(key_col))
        .distinct()
    )
    deduplicated = documents.withColumn(key_col, _row_key(doc_id, text)).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(representative_keys, key_col, "semi").drop(key_col)


def _row_key(doc_id: str, text: str) -> Column:
    return fingerprint(F.col(doc_id), F.col(text))


def _assign_components(
    documents: DataFrame, doc_id: str, text: str, scheme: MinHash, cell_nodes: int
) -> DataFrame:
    """Return each row with its key (``row``), its ``component_id`` and its representative's key (``chosen``)."""
    row_key = _row_key(doc_id, text).alias("row")
    content_hash = fingerprint(F.col(text)).alias("content")
    sketched = documents.select(
        F.col(doc_id).alias("doc_id"),
        row_key,
        content_hash,
        _minhash_sketch(text, scheme).alias("sketch"),
    )
    rows = written(sketched.select("doc_id", "row", "content", "sketch.*"))
    min_id_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    ).alias("first")
    sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "signature")]
    deduplicated = (
        rows.where("n_shingles > 0").groupBy("content").agg(min_id_row, *sketch_aggs)
    )
    nodes = written(deduplicated.withColumn("node", F.monotonically_increasing_id()))

    labels = _label_components(
        nodes,
        documents.select(row_key, sanitize_utf8(text).alias("text")),
        scheme,
        cell_nodes,
    )
    labelled = written(labels.join(nodes, "node").select("node", "label", "first"))
    representatives = lookup_join(
        labelled,
        written(labelled.groupBy("label").agg(F.min("first").alias("leader"))),
        ["label"],
    )
    content_lookup = nodes.join(
        representatives.select("node", "leader"), "node", "left"
    )
    content_lookup = content_lookup.select(
        "content", F.coalesce("leader", "first").alias("leader")
    )
    return salted_join(
        rows.drop("signature"),
        content_lookup,
        ["content"],
        find_hot_keys(rows, "content"),
    ).withColumns(
        {
            "component_id": F.coalesce("leader.doc_id", "doc_id"),
            "chosen": F.coalesce("leader.row", "row"),
        }
    )


def _label_components(
    nodes: DataFrame, row_texts: DataFrame, scheme: MinHash, cell_nodes: int
) -> DataFrame:
    """Return the component ``label`` of each ``node`` in a shared bucket. Node texts are fetched only once."""
    bucket_members = written(find_shared_buckets(nodes, scheme))
    cells = written(assign_initial_cells(bucket_members, nodes, cell_nodes))
    candidates = written(
        cells.where("at_home")
        .join(nodes, "node")
        .select("node", "cell", "signature", "first.row")
    )
    candidate_texts = lookup_join(row_texts, candidates.drop("cell"), ["row"], "inner")
    texts = written(candidate_texts.drop("row").dropDuplicates(["node"]))
    roots = connected_components(
        _find_similarity_edges(
            cells.select("cell", "node", F.col("node").alias("label")), texts, scheme
        )
    )
    labelled = written(
        _relabel_nodes(candidates.withColumn("label", F.col("node")), roots).drop("row")
    )

    unresolved = written(find_unresolved_buckets(bucket_members, labelled))
    is_small = F.col("size") <= cell_nodes
    large_bucket_nodes = written(
        labelled.select("node", "label").join(
            unresolved.where(~is_small), "node", "semi"
        )
    )
    # Each small bucket becomes one tile. Pairs where both nodes are in large buckets are tiled separately below.
    small_bucket_nodes = lookup_join(
        unresolved.where(is_small), large_bucket_nodes, ["node"]
    )
    tiles = small_bucket_nodes.select(
        F.col("key").alias("tile"), "node", F.isnull("label").alias("is_host")
    )
    if not large_bucket_nodes.isEmpty():
        large_bucket_texts = written(
            lookup_join(texts.drop("signature"), large_bucket_nodes, ["node"], "inner")
        )
        tiles = tiles.union(
            build_candidate_tiles(large_bucket_texts, scheme, cell_nodes)
        )
    second_pass_roots = connected_components(
        _find_similarity_edges(
            written(build_cross_cells(tiles, labelled, scheme)), texts, scheme
        )
    )
    return _relabel_nodes(labelled.select("node", "label"), second_pass_roots)


def _minhash_sketch(text: str, scheme: MinHash) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = scheme.shingle_sets(texts)
        columns = [
            pa.array(list(map(len, shingle_sets))),
            pa.array([row.tobytes() for row in scheme.signatures(shingle_sets)]),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "signature"])

    return apply_text_udf(
        text, lambda: compute_sketches, "struct<n_shingles bigint, signature binary>"
    )


def _find_similarity_edges(
    cells: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return enough edges to connect the labels of similar nodes in each cell, without listing every similar pair."""

    def find_edges(rows: pa.Table) -> pa.Table:
        batch_texts = rows["text"].combine_chunks()
        shingle_sets = [
            shingles
            for span in text_slices(batch_texts)
            for shingles in scheme.shingle_sets(batch_texts.slice(*span))
        ]
        labels, label_indices = np.unique(rows["label"].to_numpy(), return_inverse=True)
        union_find = _UnionFind(len(labels))

        def are_disconnected(
            left_rows: np.ndarray, right_rows: np.ndarray
        ) -> np.ndarray:
            roots = union_find.roots()
            return roots[label_indices[left_rows]] != roots[label_indices[right_rows]]

        for left_rows, right_rows in find_close_pairs(
            rows, "cell", are_disconnected, scheme
        ):
            for left, right in zip(left_rows.tolist(), right_rows.tolist()):
                is_connected = union_find.root(label_indices[left]) == union_find.root(
                    label_indices[right]
                )
                if not is_connected and scheme.are_similar(
                    shingle_sets[left], shingle_sets[right]
                ):
                    union_find.join(label_indices[left], label_indices[right])
        roots = labels[union_find.roots()]
        return pa.table(
            {"label": labels[roots != labels], "root": roots[roots != labels]}
        )

    cell_texts = salted_join(
        cells, texts, ["node"], find_hot_keys(cells, "node"), "inner"
    )
    return map_batched_groups(
        cell_texts, "cell", find_edges, "label bigint, root bigint"
    )


def _relabel_nodes(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(nodes, roots.toDF("label", "root"), ["label"])
    return joined.withColumn("label", F.coalesce("root", "label")).drop("root")


class _UnionFind:
    """Union-find over the labels in a single task. The root of each set is its smallest member."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def root(self, member: int) -> int:
        while (parent := self._parents[member]) != member:
            self._parents[member] = self._parents[parent]
            member = parent
        return member

    def join(self, left: int, right: int) -> None:
        low, high = sorted((self.root(left), self.root(right)))
        self._parents[high] = low

    def roots(self) -> np.ndarray:
        while ((grandparents := self._parents[self._parents]) != self._parents).any():
            self._parents = grandparents
        return self._parents
