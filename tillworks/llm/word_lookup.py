"""Look up every word of every document in a table that is too large to broadcast.

A plain join would shuffle one row per word in the corpus and be skewed by frequent words. Instead, documents are
shuffled in compressed blocks, each block looks up its distinct words once, and the results are joined back to the
block. Each word produces at most one row per block, regardless of its frequency.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.batches import find_runs, split_batches
from tillworks.llm.words import EncodedWords
from tillworks.session import shuffle_partitions

BLOCK_BYTES = 32 << 20
_BLOCK_BITS = 24
_PAYLOAD_SCHEMA = "block bigint, parcel binary"


def with_word_lookup(
    documents: DataFrame,
    text_col: str,
    tokenize: Callable[[pa.Array], EncodedWords],
    lookup: Callable[[DataFrame], DataFrame],
    combine: Callable[[EncodedWords, pa.Table], list[pa.Array]],
    added_columns_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``added_columns_ddl`` to ``documents``, replacing any with the same names.

    ``tokenize`` splits texts into words. ``lookup`` receives a DataFrame of ``block``, ``word`` and ``occurrences``,
    and must return exactly one row per (``block``, ``word``) pair, with its result columns. ``combine`` receives the
    words of a batch of texts and the lookup results, one row per vocabulary entry, and returns the new columns for
    that batch. Invalid UTF-8 bytes in the text are replaced with U+FFFD.
    """
    added_schema = StructType.fromDDL(added_columns_ddl)
    documents = documents.drop(*added_schema.names).withColumn(
        text_col, F.make_valid_utf8(text_col)
    )

    def count_block_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["parcel"]):
                words, occurrences = _merge_word_counts(
                    tokenize(rows[text_col]) for rows in _deserialize_batches([payload])
                )
                yield pa.record_batch(
                    {
                        "block": np.full(len(words), block_id),
                        "word": words,
                        "occurrences": occurrences,
                    }
                )

    def apply_lookup_results(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, result_payloads in zip(batch["parcel"], batch["replies"]):
                results = (
                    pa.Table.from_batches(_deserialize_batches(result_payloads.values))
                    if result_payloads.is_valid
                    else empty_results
                )
                results = results.combine_chunks()
                for rows in _deserialize_batches([payload]):
                    words = tokenize(rows[text_col])
                    columns = [
                        *rows.columns,
                        *combine(
                            words, _align_to_vocabulary(words.vocabulary, results)
                        ),
                    ]
                    yield pa.record_batch(
                        columns, [*rows.schema.names, *added_schema.names]
                    )

    blocks = _pack_blocks(documents, text_col, block_bytes)
    results_df = lookup(
        blocks.mapInArrow(
            count_block_words, "block bigint, word string, occurrences bigint"
        )
    )
    empty_results = to_arrow_schema(results_df.drop("block").schema).empty_table()
    serialized = _repartition_by_block(
        results_df.sortWithinPartitions("block", "word").mapInArrow(
            _serialize_by_block, _PAYLOAD_SCHEMA
        )
    )
    results_by_block = serialized.groupBy("lane", "block").agg(
        F.collect_list("parcel").alias("replies")
    )
    joined = blocks.join(results_by_block.hint("merge"), ["lane", "block"], "left")
    return joined.mapInArrow(
        apply_lookup_results, StructType([*documents.schema, *added_schema])
    )


def block_range() -> Column:
    """Return a bucket id shared by the blocks of 4096 partitions, used to bound the size of per-word block lists."""
    return F.shiftright("block", _BLOCK_BITS + 12)


def _merge_word_counts(
    word_batches: Iterable[EncodedWords],
) -> tuple[pa.Array, np.ndarray]:
    vocabularies, counts = zip(
        *((words.vocabulary, words.frequencies()) for words in word_batches)
    )
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    return merged.dictionary, np.bincount(
        merged.indices, np.concatenate(counts)
    ).astype(np.int64)


def _align_to_vocabulary(vocabulary: pa.Array, results: pa.Table) -> pa.Table:
    indices = pc.index_in(results["word"], value_set=vocabulary)
    if len(indices) - indices.null_count != len(vocabulary):
        raise RuntimeError(
            "the documents changed between two readings; store them first"
        )
    return (
        results.drop_columns("word")
        .filter(indices.is_valid())
        .take(pc.sort_indices(indices.drop_null()))
    )


def _pack_blocks(documents: DataFrame, text_col: str, block_bytes: int) -> DataFrame:
    """Serialize the rows of each partition into blocks of about ``block_bytes``, with globally unique ids."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id, buffered = TaskContext.get().partitionId() << _BLOCK_BITS, []
        for rows in split_batches(batches, text_col):
            buffered.append(rows)
            if sum(batch.nbytes for batch in buffered) >= block_bytes:
                yield _serialize_batches(block_id, buffered)
                block_id, buffered = block_id + 1, []
        if buffered:
            yield _serialize_batches(block_id, buffered)

    # Sort deterministically so that a retried task rebuilds the same blocks.
    return _repartition_by_block(
        documents.sortWithinPartitions(F.xxhash64(text_col)).mapInArrow(
            pack_partition, _PAYLOAD_SCHEMA
        )
    )


def _repartition_by_block(payloads: DataFrame) -> DataFrame:
    """Assign blocks to partitions round-robin. Blocks are few and large, so hash partitioning would cause skew."""
    num_partitions = shuffle_partitions(payloads.sparkSession)
    source_partition = F.shiftright("block", _BLOCK_BITS)
    target_partition = F.pmod(
        source_partition + F.hash(F.col("block") % (1 << _BLOCK_BITS)),
        F.lit(num_partitions),
    )
    return payloads.withColumn("lane", target_partition.cast("int")).repartitionById(
        num_partitions, "lane"
    )


def _serialize_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for start, length in find_runs(block_ids):
            yield _serialize_batches(
                block_ids[start], [batch.slice(start, length).drop_columns("block")]
            )


def _serialize_batches(block_id: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return pa.record_batch(
        {"block": [block_id], "parcel": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_batches(
    payloads: Iterable[pa.BinaryScalar],
) -> Iterator[pa.RecordBatch]:
    for payload in payloads:
        yield from pa.ipc.open_stream(
            payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )
