"""Read a directory of CSV exports into one row per record.

Spark's multiline CSV reader assigns each file to a single task. This module reads files line by line, in splits, so
a file of any size is distributed across the cluster even when its quoted fields contain line breaks.

A line with an odd number of quotes *toggles* the quote state (inside or outside a quoted field), so a multiline
record runs from one toggling line to the next. Such lines are merged only if together they form a correctly
quoted record. An unterminated quote therefore corrupts only its own line. Record boundaries depend on quoting
alone, regardless of the number of lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.csv_fields import FIELD_PATTERN, QUOTED_TEXT_PATTERN
from tillworks.operators.ordered import (
    next_value,
    row_position,
    previous_value,
    running_total,
    scan_groups,
)
from tillworks.operators.skew import HotKeys, find_hot_keys, lookup_join
from tillworks.schemas import DATASET_NAMES, FILE_KEY, READ_ERROR
from tillworks.scratch import checkpointed, written
from tillworks.sources.files import Folder, input_urls

MAX_RECORD_BYTES = 16 << 20

_DATASET_IN_NAME = rf"(?<![a-z])({'|'.join(DATASET_NAMES)})(?![a-z])"
_OPENS_QUOTE = rf'^(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
_STAYS_IN_QUOTE = (
    rf'^{QUOTED_TEXT_PATTERN}(?:",(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN})?\z'
)
_CLOSES_QUOTE = rf'^{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z'


def read_export_folder(
    spark: SparkSession, source: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the records of the UTF-8 files under ``source``, numbered per file with the header as record 0.

    A file's dataset is inferred from its subdirectory, as in ``orders/june.csv``. A file directly in ``source``
    must have the dataset as a word in its name, as in ``shop_orders_june.csv``. Lines may end in LF or CRLF, and
    files may be compressed. A zero-byte file gets an empty placeholder header, so that it is reported rather than
    silently skipped. An unreadable file gets the same placeholder, with a ``read_error`` of ``not_utf8``, or
    ``record_too_large`` if a multiline record exceeds ``max_record_bytes``.
    """
    folder = Folder(spark, source)
    if not folder.has(""):
        raise FileNotFoundError(f"there is no folder of exports at {source}")
    text_df = spark.read.text(folder.path, lineSep="\n", recursiveFileLookup=True)
    lines = text_df.select(
        *_file_key("_metadata.file_path", folder),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_no"),
        F.col("value").alias("text"),
    )
    large_files = find_hot_keys(lines, *FILE_KEY)
    lines = _number_lines(lines, large_files)
    spans = _multiline_spans(lines, large_files)
    unreadable = _find_unreadable_files(lines, spans, max_record_bytes)
    merged = _join_lines(lookup_join(lines, unreadable, FILE_KEY, "anti"), spans)
    numbered = scan_groups(
        merged, FILE_KEY, ["line_no"], {"position": row_position()}, large_files
    )
    record_text = F.regexp_replace("text", r"\r\z", "").alias("record_text")
    records = written(
        numbered.select(
            *FILE_KEY, (F.col("position") - 1).alias("record_no"), record_text
        )
    )

    skipped = (
        input_urls(text_df)
        .select(*_file_key("url", folder))
        .join(records.where("record_no = 0"), FILE_KEY, "anti")
    )
    placeholders = skipped.selectExpr("*", "0L AS record_no", "'' AS record_text").join(
        unreadable, FILE_KEY, "left"
    )
    return records.unionByName(written(placeholders), allowMissingColumns=True)


def _find_unreadable_files(
    lines: DataFrame, spans: DataFrame, max_record_bytes: int
) -> DataFrame:
    invalid_utf8 = lines.where("NOT is_utf8").select(
        *FILE_KEY, F.lit("not_utf8").alias(READ_ERROR)
    )
    oversized = spans.where(F.col("size") > max_record_bytes).select(
        *FILE_KEY, F.lit("record_too_large")
    )
    return written(
        invalid_utf8.union(oversized)
        .groupBy(*FILE_KEY)
        .agg(F.min(READ_ERROR).alias(READ_ERROR))
    )


def _file_key(url_column: str, source: Folder) -> list[Column]:
    """Derive the ``dataset`` and ``file_name`` columns from the file URL in ``url_column``."""
    depth = sum(1 for segment in source.path.split("/") if segment)
    encoded_path = F.regexp_replace(url_column, f"^(?:[^/]+/+){{{depth}}}", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    parts = F.split(path, "/", 2)
    dataset = F.when(F.size(parts) == 2, parts[0]).otherwise(
        F.regexp_extract(F.lower(path), _DATASET_IN_NAME, 1)
    )
    return [dataset.alias("dataset"), F.element_at(parts, -1).alias("file_name")]


def _number_lines(lines: DataFrame, large_files: HotKeys) -> DataFrame:
    """Add line numbers and running totals of bytes, toggling lines and lines that cannot be inside a quoted field."""
    has_odd_quotes = F.regexp_count("text", F.lit('"')) % 2 == 1
    flagged = lines.withColumns(
        {"toggles": has_odd_quotes, "outside": ~F.col("text").rlike(_STAYS_IN_QUOTE)}
    )
    flagged = flagged.withColumns(
        {"is_utf8": F.is_valid_utf8("text"), "bytes": F.octet_length("text") + 1}
    )
    running_counts = {
        "line_no": row_position(),
        "bytes_so_far": running_total(F.col("bytes")),
        "toggle_no": running_total(F.col("toggles").cast("int")),
        "outside_no": running_total(F.col("outside").cast("int")),
    }
    return written(
        scan_groups(
            flagged, FILE_KEY, ["split", "read_no"], running_counts, large_files
        )
    )


def _multiline_spans(lines: DataFrame, large_files: HotKeys) -> DataFrame:
    """Return the ``first_line``, ``last_line`` and ``size`` of each multiline record.

    Each record has two rows, one for its opening ``toggle_no`` and one for its closing ``toggle_no``.
    """
    opens_quote = F.col("text").rlike(_OPENS_QUOTE).alias("opens")
    closes_quote = F.col("text").rlike(_CLOSES_QUOTE).alias("closes")
    span_end = F.struct("line_no", "outside_no", "bytes_so_far", closes_quote).alias(
        "ending"
    )
    toggle_lines = (
        lines.where("toggles").select("*", opens_quote, span_end).drop("text")
    )
    pairs = scan_groups(
        toggle_lines,
        FILE_KEY,
        ["toggle_no"],
        {"next": next_value("ending")},
        large_files,
    )
    only_quoted_text_between = F.col("next.outside_no") == F.col("outside_no") + 1
    is_valid = F.coalesce(
        F.col("opens") & F.col("next.closes") & only_quoted_text_between, F.lit(False)
    )
    pairs = checkpointed(
        pairs.withColumns(
            {"fits": is_valid, "misfit_no": F.when(~is_valid, F.col("toggle_no"))}
        )
    )
    # A line that ends a record cannot also start one, so keep every other pair in a run of valid pairs.
    runs = scan_groups(
        pairs,
        FILE_KEY,
        ["toggle_no"],
        {"last_misfit": previous_value("misfit_no")},
        large_files,
    )
    is_span_start = F.col("fits") & (
        (F.col("toggle_no") - F.coalesce("last_misfit", F.lit(0))) % 2 == 1
    )
    spans = runs.where(is_span_start).select(
        *FILE_KEY,
        F.explode(F.array("toggle_no", F.col("toggle_no") + 1)).alias("toggle_no"),
        F.col("line_no").alias("first_line"),
        F.col("next.line_no").alias("last_line"),
        (F.col("next.bytes_so_far") - F.col("bytes_so_far") + F.col("bytes")).alias(
            "size"
        ),
    )
    return written(spans)


def _join_lines(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge the lines of multiline records, returning one row per record with its first line number."""
    with_spans = lookup_join(lines, spans, [*FILE_KEY, "toggle_no"])
    in_span = F.coalesce(F.col("line_no") <= F.col("last_line"), F.lit(False))
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
    )
    merged = (
        with_spans.where(in_span)
        .groupBy(*FILE_KEY, F.col("first_line").alias("line_no"))
        .agg(text.alias("text"))
    )
    return with_spans.where(~in_span).select(*merged.columns).union(merged)
