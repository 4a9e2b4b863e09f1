"""Corpus table schemas and helpers for deterministic splitting, sampling and salting."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, ignoring any extra columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"{prefix}_{suffix}") not in existing
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. A null ID is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def fingerprint(*values: Column) -> Column:
    """Return a non-null SHA-256 digest truncated to 16 bytes, so joins need not shuffle the full text."""
    digests = [
        F.coalesce(F.sha2(value.cast("string"), 256), F.lit("null")) for value in values
    ]
    return F.unhex(F.substring(F.sha2(F.concat_ws(",", *digests), 256), 1, 32))


def salt_for(group_size: Column, rows_per_salt: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a salt that splits a group into subgroups of about ``rows_per_salt`` rows."""
    return F.pmod(F.xxhash64(*columns), F.ceil(group_size / rows_per_salt))


def all_salts(group_size: Column, rows_per_salt: int) -> Column:
    """Return an array of every salt that ``salt_for`` can produce for a group of ``group_size`` rows."""
    return F.sequence(F.lit(0), F.ceil(group_size / rows_per_salt) - 1)
