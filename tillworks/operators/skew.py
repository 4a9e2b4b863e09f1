"""Skew-resistant joins for tables dominated by a few hot keys, such as the guest checkout."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.session import BROADCAST_ROWS, HOT_KEY_ROWS, shuffle_partitions

_SAMPLED_ROWS_PER_HOT_KEY = 50
_SPLITS_PER_PARTITION = 4
_BITMAP_WORDS = 1 << 20
_SALT_COLUMN = "_salt"
_RIGHT_SALT_COLUMN = "_piece"


@dataclass(frozen=True)
class HotKeys:
    """A table's most frequent keys, as a mapping from key hash to number of salt splits.

    The mapping only affects partitioning. An inaccurate or stale one hurts performance but never changes results.
    """

    ways: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def by_weight(cls, spark: SparkSession, sample_counts: Mapping[int, int]) -> Self:
        """Allocate :func:`total_salt_splits` in proportion to sampled row counts, rounding up to powers of two."""
        total_rows = sum(sample_counts.values())
        total_splits = total_salt_splits(spark)
        splits = {
            key_hash: min(count, -(-total_splits * count // total_rows))
            for key_hash, count in sample_counts.items()
        }
        return cls(
            {
                key_hash: 1 << (num_splits - 1).bit_length()
                for key_hash, num_splits in splits.items()
            }
        )

    def __bool__(self) -> bool:
        return bool(self.ways)

    def holds(self, key_cols: Sequence[str]) -> Column:
        """Return whether the row's key is hot; never null."""
        return F.expr(
            f"xxhash64({', '.join(key_cols)}) IN ({', '.join(f'{key_hash}L' for key_hash in self.ways)})"
        )

    def ways_of(self, key_cols: Sequence[str]) -> Column:
        """Return the number of salt splits for the row's key, or 1 if it is not hot."""
        keys_by_splits: dict[int, dict[int, int]] = defaultdict(dict)
        for key_hash, num_splits in self.ways.items():
            keys_by_splits[num_splits][key_hash] = num_splits
        splits_expr = F.when(~self.holds(key_cols), 1)
        for num_splits in sorted(keys_by_splits, reverse=True):
            splits_expr = splits_expr.when(
                HotKeys(keys_by_splits[num_splits]).holds(key_cols), num_splits
            )
        return splits_expr.otherwise(1)


def total_salt_splits(spark: SparkSession) -> int:
    """Return the number of salt splits shared by a table's hot keys, which also caps the keys worth salting."""
    return _SPLITS_PER_PARTITION * shuffle_partitions(spark)


def sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect a table's hot keys."""
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS.of(spark))


def find_hot_keys(df: DataFrame, *key_cols: Column | str) -> HotKeys:
    """Detect the hot keys of ``df`` by sampling the key columns.

    ``df`` should be cheap to scan: a stored table rather than a join. Any key not returned has fewer than
    ``spark.tillworks.hotKeyRows`` rows, or fewer than a quarter of the rows in an average shuffle partition.
    """
    spark = df.sparkSession
    fraction = sample_fraction(spark)
    counts = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(F.xxhash64(*key_cols).alias("hash"))
        .count()
    )
    hot_counts = counts.where(F.col("count") >= HOT_KEY_ROWS.of(spark) * fraction)
    return HotKeys.by_weight(
        spark,
        dict(
            hot_counts.orderBy(F.desc("count"), "hash").take(total_salt_splits(spark))
        ),
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``key_cols``, preserving the column order of ``left``. With ``null_safe``, null keys match.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``, here and in the other joins in this module.
    """
    aliases = {name: f"_right_{name}" for name in key_cols}
    condition = " AND ".join(
        f"{name} {'<=>' if null_safe else '='} {alias}"
        for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    hot_keys: HotKeys,
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``key_cols``, salting the left rows of ``hot_keys`` and replicating their right rows for each salt."""
    if not hot_keys:
        return join_on(left, right, key_cols, how, null_safe)
    return join_on(
        *_add_salt(left, right, key_cols, hot_keys),
        [*key_cols, _SALT_COLUMN],
        how,
        null_safe,
    ).drop(_SALT_COLUMN)


def _add_salt(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each left row, and replicate each right row for every salt of its key.

    The salt is a hash of the first non-key column, usually an ID, and the partition ID, which distributes even
    identical rows. Unlike a random salt, it is deterministic across task retries.
    """
    num_splits = hot_keys.ways_of(key_cols) if hot_keys else F.lit(1)
    non_key_cols = [name for name in left.columns if name not in key_cols]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *non_key_cols[:1]), num_splits
    ).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), num_splits - 1))
    return left.withColumn(_SALT_COLUMN, salt), right.withColumn(
        _SALT_COLUMN, all_salts
    )


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
) -> DataFrame:
    """Left join with salting on both sides, for keys that may also have many distinct right rows.

    Those rows are salted by a hash of their values, and each left row is replicated for the salts that occur. The
    broadcast list of salts has at most one row per split in ``right_hot_keys``.
    """
    if not right_hot_keys:
        return salted_join(left, right, key_cols, left_hot_keys)
    right = right.withColumn(
        _RIGHT_SALT_COLUMN,
        F.pmod(F.xxhash64(*right.columns), right_hot_keys.ways_of(key_cols)),
    )
    right_salts = (
        right.where(right_hot_keys.holds(key_cols))
        .select(*key_cols, _RIGHT_SALT_COLUMN)
        .distinct()
    )
    left = join_on(left, F.broadcast(right_salts), key_cols).fillna(
        0, [_RIGHT_SALT_COLUMN]
    )
    return join_on(
        *_add_salt(left, right, key_cols, left_hot_keys),
        [*key_cols, _RIGHT_SALT_COLUMN, _SALT_COLUMN],
    ).drop(_RIGHT_SALT_COLUMN, _SALT_COLUMN)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table that is usually small but unbounded, such as one row per state or per file.

    ``lookup`` is counted first, so it should be stored or checkpointed. It is broadcast only if it is small enough;
    otherwise a shuffle join is used, with the hot keys of ``df`` salted. If ``df`` is expensive to compute, pass
    ``probe``, a stored table with the same keys, to sample for hot keys instead. A ``semi`` or ``anti`` join
    shuffles only the rows that pass the :func:`split_by_key_bitmap` pre-filter.
    """
    if lookup.count() <= BROADCAST_ROWS.of(df.sparkSession):
        return join_on(df, F.broadcast(lookup), key_cols, how, null_safe)
    hot_keys = find_hot_keys(df if probe is None else probe, *key_cols)
    if how not in ("semi", "anti"):
        return salted_join(df, lookup, key_cols, hot_keys, how, null_safe)
    candidates, unmatched = split_by_key_bitmap(df, lookup, key_cols)
    joined = salted_join(candidates, lookup, key_cols, hot_keys, how, null_safe)
    return joined.union(unmatched) if how == "anti" else joined


def split_by_key_bitmap(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup`` and rows that definitely do not.

    Broadcasts a bitmap of key hashes (a single-hash Bloom filter) with at most ``_BITMAP_WORDS`` rows. The false
    positive rate is about 1.5% per million keys.
    """
    hash_sql = f"xxhash64({', '.join(f'string({name})' for name in key_cols)})"
    word_index = F.expr(f"pmod({hash_sql}, {_BITMAP_WORDS})")
    mask_sql = f"shiftleft(1L, int(shiftrightunsigned({hash_sql}, 58)))"
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask_sql})").alias("_bits")
    )
    joined = join_on(df.withColumn("_word", word_index), F.broadcast(bitmap), ["_word"])
    is_set = F.expr(f"coalesce(_bits & {mask_sql}, 0) <> 0")
    return joined.where(is_set).drop("_word", "_bits"), joined.where(~is_set).drop(
        "_word", "_bits"
    )
