"""Ingestion of CSV exports into raw tables: profiling, landing, loading, querying in place and archiving.

These jobs operate on *records*: one row per CSV record, with ``dataset``, ``file_name``, ``record_no`` (0 is the
header) and ``record_text``. Records are read from an export directory, the lake, or a ``csv_records`` table.
"""
