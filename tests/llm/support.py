"""Builders for small test corpora and naive reference implementations of the operators' expected behavior."""

import random
import re
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.corpus import SCHEMAS

_ARROW_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
SYLLABLES = {
    "north": ["ka", "rin", "sto", "vek", "ul", "bra", "nik", "dor"],
    "south": ["ma", "lí", "ño", "que", "ia", "pe", "su", "ción"],
    "east": ["жи", "ла", "мо", "ст", "ве", "ры", "ко", "да"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r ",
    "12 345 -- ?!",
    "x",
    "  two  Words ",
    "ÄB äb ab AB\x1cab\x85",
    "<s> </s><unk> <0x41>\x00",
    "😀𝔘 梦龘 é\r\n\r\n",
    "a" + " " * 41 + "b" * 50,
    "﻿marked �",
]
# Column names that operators use internally. Input columns with these names must pass through without conflicts.
CONFLICTING_COLUMNS = "block lane word count row row_0 loss_0 masked_0 node label key cell host line id score length".split()


def prose(seed: int, words: int = 60, language: str = "north") -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(random_words).capitalize() + "."


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "a",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_numbered_documents(texts: Iterable[str | None], first: int = 0) -> list[tuple]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, first)]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    df = spark.createDataFrame(
        _table("documents", rows), SCHEMAS["documents"]
    ).repartition(2)
    return df.selectExpr(
        "*", *(f"'mine' AS {column}" for column in CONFLICTING_COLUMNS if clashing)
    )


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            _table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def reference_split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def get_fold(doc_id: int | None, num_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def _table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = _ARROW_SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
