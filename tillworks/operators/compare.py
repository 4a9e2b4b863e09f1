"""Change detection between two versions of a keyed table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_versions(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Diff two table versions using a null-safe full outer join on ``key_cols``.

    ``measures`` maps labels to the columns to compare. Returns one row per key with ``old_<label>``, ``new_<label>``
    and ``change_kind`` (inserted, deleted, updated or unchanged).
    """

    def pack_structs(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.struct(*key_cols).alias("key"), F.struct(*measures.values()).alias(side)
        )

    change_kind = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    values = [
        F.col(side)[name].alias(f"{side}_{label}")
        for side in ("old", "new")
        for label, name in measures.items()
    ]
    joined = pack_structs(old, "old").join(pack_structs(new, "new"), "key", "full")
    return joined.select("key.*", *values, change_kind.alias("change_kind"))
