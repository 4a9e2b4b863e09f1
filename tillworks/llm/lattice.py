"""SentencePiece encoding and decoding, with the tokenization lattice built from DataFrame operations.

Each distinct word is exploded into its substrings, up to the maximum piece length. An equi-join with the piece table
yields the edges of the word's lattice. The edges are grouped by word, and a higher-order ``aggregate`` runs Viterbi
over them: a forward pass selects the best edge into each position, then backtracking recovers the path.

BPE scores are merge ranks, not log probabilities, so the highest-scoring path does not match the model's encoding.
Edges are instead validated with the range check in ``tillworks.llm.pieces``: an edge is valid only if the merge
order allows it after the current path, and the longest valid edge is selected.

Each lattice is aggregated within a single row, so words longer than 256 bytes are first split at token boundaries.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.pieces import NO_POSITION, PieceModel, Segmenter
from tillworks.llm.word_lookup import BLOCK_BYTES, block_range, with_word_lookup
from tillworks.llm.words import EncodedWords
from tillworks.session import shuffle_partitions

_PIECES_SCHEMA = "text string, id int, place int, right_length int, low int, high int"
_EDGE_TYPE = (
    "struct<end int, start int, id int, place int, tested_at int, low int, high int>"
)
_LATTICE_BYTES = 256
_NUM_SHARDS = 64


def encode(
    documents: DataFrame,
    model: PieceModel,
    *,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``token_ids`` column with the SentencePiece encoding of the full text, without BOS or EOS tokens.

    All rows are preserved, including duplicates. Empty or null text produces no ids, and out-of-vocabulary
    characters use byte fallback. An existing ``token_ids`` column is replaced.
    """

    def encode_words(requests: DataFrame) -> DataFrame:
        # Use a fixed partition count, since each word expands about 100x after the shuffle size is measured.
        num_partitions = shuffle_partitions(requests.sparkSession)
        sharded = requests.withColumn(
            "share",
            F.pmod(F.xxhash64("word"), F.lit(num_partitions * _NUM_SHARDS)).cast("int"),
        )
        grouped = sharded.repartition(num_partitions, "share").groupBy(
            "word", "share", block_range()
        )
        words = grouped.agg(F.collect_list("block").alias("blocks")).select(
            "share", "word", "blocks"
        )
        return _with_token_ids(words, model).select(
            F.explode("blocks").alias("block"), "word", "ids"
        )

    split = partial(Segmenter(model.pieces).words, max_bytes=_LATTICE_BYTES)
    return with_word_lookup(
        documents,
        text,
        split,
        encode_words,
        _concat_token_ids,
        "token_ids array<int>",
        block_bytes,
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null input returns null.

    Control, null and out-of-range ids are skipped, and invalid UTF-8 bytes become U+FFFD. This is the inverse of
    ``encode``, except that the model cannot distinguish U+2581 from a space.
    """
    surfaces = F.split(
        F.lit(",".join(surface.hex() for surface in model.surfaces)), ","
    )
    hex_text = F.array_join(
        F.transform(token_ids, lambda token_id: F.get(surfaces, token_id)), ""
    )
    return F.regexp_replace(
        F.make_valid_utf8(F.unhex(hex_text).cast("string")), r"\A ", ""
    )


def _with_token_ids(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the token ids of each ``word``.

    Words are partitioned by ``share`` and their edges are generated in ``number`` order, so grouping by these two
    columns needs no shuffle and its input is already sorted. Only a word's first edge carries its other columns.
    """
    edges = _build_edges(
        words.withColumn("number", F.monotonically_increasing_id()), model
    )
    edges_with_payload = edges.select(
        "number",
        "share",
        "edge",
        F.when(F.col("end") == 1, F.struct(*words.columns)).alias("own"),
    )
    lattices = edges_with_payload.groupBy("number", "share").agg(
        F.first("own", ignorenulls=True).alias("own"),
        F.sort_array(F.collect_list("edge")).alias("edges"),
    )
    return lattices.select(
        "own.*", _backtrack(_forward_pass(F.col("edges")), model).alias("ids")
    )


def _build_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return one ``edge`` per piece occurrence in a word, plus one per out-of-vocabulary character."""
    pieces = words.sparkSession.createDataFrame(model.pieces, _PIECES_SCHEMA)
    max_piece_length = pc.max(pc.utf8_length(model.pieces["text"])).as_py()
    start = F.col("start")
    end = F.col("end")
    text = F.col("text")
    substrings = (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.greatest(end - max_piece_length, F.lit(0)), end - 1)
            ),
        )
        .withColumn("text", F.substring("word", start + 1, end - start))
    )
    # Safe to broadcast: the piece table is bounded by the vocabulary size, regardless of corpus size.
    matched = substrings.join(F.broadcast(pieces), "text", "left").where(
        F.col("id").isNotNull() | (end - start == 1)
    )
    piece_or_char_id = F.coalesce("id", -1 - F.ascii(text)).alias("id")
    tested_at = F.when(end - start > 1, end - F.col("right_length") - 1).alias(
        "tested_at"
    )
    position = F.coalesce("place", F.lit(NO_POSITION)).alias("place")
    return matched.withColumn(
        "edge",
        F.struct("end", "start", piece_or_char_id, position, tested_at, "low", "high"),
    )


def _forward_pass(edges: Column) -> Column:
    """Select the best edge into each position: the first valid one, as edges are sorted by end, longest first."""

    def step(best_edges: Column, edge: Column) -> Column:
        prev_position = F.get(best_edges, edge["tested_at"])["place"]
        is_valid = edge["tested_at"].isNull() | (prev_position >= edge["low"]) & (
            prev_position < edge["high"]
        )
        return F.when(
            (F.size(best_edges) < edge["end"]) & is_valid,
            F.concat(best_edges, F.array(edge)),
        ).otherwise(best_edges)

    return F.aggregate(edges, F.array().cast(f"array<{_EDGE_TYPE}>"), step)


def _backtrack(best_edges: Column, model: PieceModel) -> Column:
    """Return the token ids on the best path by backtracking from the end of the word."""
    byte_ids = F.lit(model.byte_ids)

    def to_token_ids(edge: Column) -> Column:
        character = F.decode(F.unhex(F.lpad(F.hex(-1 - edge["id"]), 8, "0")), "UTF-32")
        hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
        fallback_ids = F.transform(
            hex_bytes, lambda byte: F.get(byte_ids, F.conv(byte, 16, 10).cast("int"))
        )
        return F.when(edge["id"] >= 0, F.array(edge["id"])).otherwise(fallback_ids)

    def step(path: Column, edge: Column) -> Column:
        extended_path = F.struct(
            edge["start"].alias("start"),
            F.concat(to_token_ids(edge), path["ids"]).alias("ids"),
        )
        return F.when(edge["end"] > path["start"], path).otherwise(extended_path)

    empty_path = F.struct(
        F.lit(None).cast("int").alias("start"),
        F.array().cast("array<int>").alias("ids"),
    )
    return F.aggregate(F.reverse(best_edges), empty_path, step)["ids"]


def _concat_token_ids(words: EncodedWords, answers: pa.Table) -> list[pa.Array]:
    """Concatenate the per-word token ids into one list per text."""
    ids = answers["ids"].combine_chunks().take(words.codes)
    return [pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)]
