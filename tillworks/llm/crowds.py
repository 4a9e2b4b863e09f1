"""Prefix filtering to split buckets too large for one tile, without losing pairs that pass exact verification.

Oversized buckets typically hold many variants of one text, some just below the similarity threshold. Their
signatures are all close, so comparing signatures would take quadratic time.

Instead, each node's shingles are sorted by ascending document frequency (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008). Two sets share nothing before their first common shingle, so its position
bounds their overlap, and hence the maximum size of a match (the ``reach`` column). A heavily edited variant starts
with unique shingles, and its common shingles come too late to produce any candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import all_salts, salt_for
from tillworks.llm.minhash import MinHash
from tillworks.llm.word_lookup import with_word_lookup
from tillworks.llm.words import EncodedWords, segment_ids
from tillworks.operators.skew import lookup_join
from tillworks.scratch import written

_BLOCKING_KEY = ["shingle", "host_size", "host_party"]
_NO_GROUP = -1


def build_candidate_tiles(
    nodes: DataFrame, minhash: MinHash, nodes_per_tile: int
) -> DataFrame:
    """Build bounded-size tiles so that any two similar nodes with different labels share a tile.

    ``nodes`` is a materialised table of ``node``, ``label`` and ``text``. The smaller node of a pair is on the index
    side (``is_host``). Index entries are blocked by shingle, size and group (``party``), and each node probes every
    block within its size bounds. Each large component is its own group, and pairs within it are skipped.
    """
    large_components = (
        nodes.groupBy("label").count().where(F.col("count") > nodes_per_tile)
    )
    groups = written(large_components.select("label", F.col("label").alias("party")))
    entries = written(
        lookup_join(
            _get_prefix_shingles(nodes, minhash), groups, ["label"], probe=nodes
        ).fillna(_NO_GROUP)
    )
    index = (
        entries.where("reach >= size")
        .select("shingle", "size", "party", "node")
        .toDF(*_BLOCKING_KEY, "node")
    )
    blocks = written(
        index.groupBy(*_BLOCKING_KEY).agg(
            F.count("*").alias("hosts"), F.min("node").alias("first_host")
        )
    )

    size, group = F.col("size"), F.col("party")
    in_size_range = F.col("host_size").between(
        size * minhash.min_percent / 100, F.least(size, "reach")
    )
    needs_comparison = ((group == _NO_GROUP) | (group != F.col("host_party"))) & F.expr(
        "hosts > 1 OR node != first_host"
    )
    probes = written(
        lookup_join(entries, blocks, ["shingle"], "inner").where(
            in_size_range & needs_comparison
        )
    )
    probed_blocks = written(
        probes.groupBy(*_BLOCKING_KEY, "hosts").agg(F.count("*").alias("guests"))
    )

    is_index_side = F.col("is_host")
    members = index.withColumn("is_host", F.lit(True)).union(
        probes.select(*index.columns, F.lit(False))
    )
    own_side_size, other_side_size = (
        F.expr(f"if(is_host, {sides})") for sides in ("hosts, guests", "guests, hosts")
    )
    salts = {
        "own": salt_for(own_side_size, nodes_per_tile, "node"),
        "other": F.explode(all_salts(other_side_size, nodes_per_tile)),
    }
    tile = F.xxhash64(
        *_BLOCKING_KEY,
        F.when(is_index_side, F.array("own", "other")).otherwise(
            F.array("other", "own")
        ),
    )
    salted = lookup_join(members, probed_blocks, _BLOCKING_KEY, "inner").withColumns(
        salts
    )
    return salted.select(tile.alias("tile"), "node", is_index_side)


def _get_prefix_shingles(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each prefix ``shingle`` that could be the first one a node of ``size`` shingles shares with a match."""
    min_percent = minhash.min_percent

    def encode_shingles(texts: pa.Array) -> EncodedWords:
        sets = minhash.shingle_sets(texts)
        return EncodedWords.of(
            pa.array(np.concatenate(sets).view(np.int64)),
            np.cumsum([0, *map(len, sets)]),
        )

    def join_doc_freqs(requests: DataFrame) -> DataFrame:
        doc_freqs = requests.groupBy("word").agg(F.sum("occurrences").alias("holders"))
        return requests.drop("occurrences").join(doc_freqs, "word")

    def build_prefixes(
        shingles: EncodedWords, lookup_results: pa.Table
    ) -> list[pa.Array]:
        hashes = shingles.vocabulary.cast(pa.int64()).to_numpy()
        doc_freqs = lookup_results["holders"].to_numpy()
        sizes = shingles.per_text
        text_ids = segment_ids(shingles.offsets)
        rarest_first = shingles.codes[
            np.lexsort([hashes[shingles.codes], doc_freqs[shingles.codes], text_ids])
        ]
        prefix_lengths = sizes * (100 - min_percent) // 100 + 1
        prefix_codes = rarest_first[
            np.arange(len(text_ids)) - shingles.offsets[text_ids]
            < prefix_lengths[text_ids]
        ]
        shared_hashes = pa.array(
            hashes[prefix_codes], mask=doc_freqs[prefix_codes] == 1
        )
        return [
            pa.array(sizes),
            pa.ListArray.from_arrays(
                np.append(0, np.cumsum(prefix_lengths)), shared_hashes
            ),
        ]

    prefixes = with_word_lookup(
        nodes,
        "text",
        encode_shingles,
        join_doc_freqs,
        build_prefixes,
        "size bigint, rarest array<bigint>",
    )
    entries = prefixes.select(
        "node", "label", "size", F.posexplode("rarest").alias("position", "shingle")
    )
    max_match_size = F.expr(
        f"(size - position) * {100 + min_percent} div {min_percent} - size"
    )
    return (
        entries.where(F.isnotnull("shingle"))
        .withColumn("reach", max_match_size)
        .drop("position")
    )
