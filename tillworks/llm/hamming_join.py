"""Multi-index Hamming join on signatures that avoids materialising all pairs in a bucket.

A *node* is a distinct text with its signature, and nodes that share a key from ``tillworks.llm.minhash`` form a
*bucket*. Nodes with close signatures are grouped into bounded-size *cells* in two steps:

1. Each node is assigned to its *anchor*, the most central node it shares a bucket with. Linking within these initial
   cells resolves a cluster of near-duplicates in linear time and gives each node a provisional component *label*.
2. Buckets that still contain multiple labels are searched, as *tiles*, for close signatures with different labels.
   Those nodes are grouped into further cells, so every edge that could change a connected component is checked.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.batches import map_batched_groups
from tillworks.llm.corpus import all_salts, salt_for
from tillworks.llm.minhash import MinHash
from tillworks.llm.words import as_list
from tillworks.operators.skew import find_hot_keys, lookup_join
from tillworks.scratch import written

_WITNESSES = 8
_SHINGLES_PER_NODE = 16_384


def find_shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``key`` and ``node`` for buckets with multiple nodes. ``weight`` is the sum of a node's bucket sizes."""

    def enumerate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = minhash.keys(_signature_matrix(batch))
            yield pa.record_batch(
                {
                    "key": keys.ravel(),
                    "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
                }
            )

    entries = nodes.select("node", "signature").mapInArrow(
        enumerate_keys, "key bigint, node bigint"
    )
    hot_keys = find_hot_keys(entries, "key")
    # Salt hot buckets and estimate their size as the count for one salt times the number of salts.
    n_salts = hot_keys.ways_of(["key"]) if hot_keys else F.lit(1)
    salted = (
        entries.withColumn("salt", F.pmod(F.xxhash64("node"), n_salts))
        if hot_keys
        else entries
    )
    size = F.count("*").over(Window.partitionBy(*salted.drop("node").columns)) * n_salts
    members = salted.withColumn("size", size).where("size > 1")
    return members.select(
        "key", "node", F.sum("size").over(Window.partitionBy("node")).alias("weight")
    )


def assign_initial_cells(
    members: DataFrame, nodes: DataFrame, nodes_per_cell: int
) -> DataFrame:
    """Partition nodes that share an anchor into cells. Each node has exactly one primary cell, flagged ``at_home``.

    A very long text counts as several nodes towards cell size. The anchor and a small sample of its nodes are
    replicated to all of its cells to connect them.
    """
    bucket_anchors = written(
        members.groupBy("key").agg(F.max(F.struct("weight", "node")).alias("offer"))
    )
    node_anchors = (
        lookup_join(members, bucket_anchors, ["key"])
        .groupBy("node")
        .agg(F.max("offer")["node"].alias("anchor"))
    )
    anchored = written(node_anchors.join(nodes.select("node", "n_shingles"), "node"))
    weighted_size = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_NODE)).alias(
        "room"
    )
    sizes = written(
        anchored.groupBy("anchor").agg(F.count("*").alias("count"), weighted_size)
    )
    node = F.col("node")
    primary_salt = salt_for(F.col("room"), nodes_per_cell, node)
    anchor_salts = all_salts(F.col("room"), nodes_per_cell)
    node_salts = F.when(
        salt_for(F.col("count"), _WITNESSES, node, "anchor") == 0, anchor_salts
    ).otherwise(F.array(primary_salt))
    cell = F.xxhash64("anchor", "piece").alias("cell")
    salted = lookup_join(anchored, sizes, ["anchor"]).withColumn(
        "piece", F.explode(node_salts)
    )
    anchor_replicas = sizes.withColumn("piece", F.explode(anchor_salts)).select(
        cell, "anchor", F.lit(False)
    )
    assignments = salted.select(
        cell, node, (F.col("piece") == primary_salt).alias("at_home")
    ).union(anchor_replicas)
    return assignments.groupBy("cell", "node").agg(F.max("at_home").alias("at_home"))


def find_unresolved_buckets(members: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return ``key``, ``node`` and bucket ``size`` for buckets that contain multiple labels."""
    entries = members.join(labelled.select("node", "label"), "node")
    buckets = entries.groupBy("key").agg(
        F.count("*").alias("size"), (F.min("label") < F.max("label")).alias("mixed")
    )
    return lookup_join(
        members.drop("weight"),
        written(buckets.where("mixed").drop("mixed")),
        ["key"],
        "inner",
    )


def build_cross_cells(
    tiles: DataFrame, labelled: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build a cell for each pair of initial cells with close nodes of different labels, containing only those nodes.

    ``tiles`` has a ``tile`` and ``node`` per row. A pair is compared only if at least one of its nodes is flagged
    ``is_host`` in the tile.
    """

    def find_cross_cell_matches(table: pa.Table) -> pa.Table:
        labels = table["label"].to_numpy()
        is_index_side = table["is_host"].to_numpy()
        cells, cell_indices = np.unique(table["cell"].to_numpy(), return_inverse=True)

        def should_compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (labels[left] != labels[right]) & (
                is_index_side[left] | is_index_side[right]
            )

        encoded_matches = [np.empty(0, np.int64)]
        for left, right in find_close_pairs(table, "tile", should_compare, minhash):
            encoded_matches += [
                left * len(cells) + cell_indices[right],
                right * len(cells) + cell_indices[left],
            ]
        row_indices, partner_indices = np.divmod(
            np.unique(np.concatenate(encoded_matches)), len(cells)
        )
        return (
            table.select(["node", "label", "cell"])
            .take(row_indices)
            .append_column("partner", [cells[partner_indices]])
        )

    schema = "node bigint, label bigint, cell bigint, partner bigint"
    matches = map_batched_groups(
        tiles.join(labelled, "node"), "tile", find_cross_cell_matches, schema
    )
    cell = F.xxhash64(F.least("cell", "partner"), F.greatest("cell", "partner"))
    return matches.select(cell.alias("cell"), "node", "label").distinct()


def find_close_pairs(
    table: pa.Table,
    key: str,
    should_compare: Callable[[np.ndarray, np.ndarray], np.ndarray],
    minhash: MinHash,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of row pairs with the same ``key`` and close signatures, by increasing row offset.

    ``should_compare`` is re-evaluated for each offset, so it can skip rows that the caller has since linked.
    """
    groups = table[key].to_numpy()
    signatures = _signature_matrix(table)
    left, offset = np.arange(len(groups)), 0
    while len(left):
        offset += 1
        left = left[left + offset < len(groups)]
        left = left[groups[left] == groups[left + offset]]
        candidates = left[should_compare(left, left + offset)]
        matches = candidates[
            minhash.are_close(signatures[candidates], signatures[candidates + offset])
        ]
        yield matches, matches + offset


def _signature_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(as_list(table["signature"])), np.uint8).reshape(
        len(table), -1
    )
