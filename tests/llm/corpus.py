"""Small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import assert_same_rows

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"
PAGE_SCHEMA = "page_id long, url string, html string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    row key size rank digest count score kept host path words lines group_id component_id length
    offset piece position payload before copy target text_hash a.b
""".split()

_SYLLABLES = "an be cho di el fa gü hin ja ké lo mu ne or pi qua ri so tu ve".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def prose(seed: object, words: int = 80) -> str:
    """Generate seeded random text with few repeated words."""
    rng = Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(words))


def make_doc(
    doc_id: int | None, text: str | None, source: str | None = "web", lang="en"
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, DOC_SCHEMA)


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_docs_df(
        spark, [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns that operators must not confuse with their internal columns."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def append_clashing_values(rows: list[tuple]) -> list[tuple]:
    """Append the values that :func:`with_clashing_columns` adds to each row."""
    return [(*row, *["extra"] * len(CLASHING_NAMES)) for row in rows]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result's columns and rows match DuckDB's output on the corpus tables."""
    connection = duckdb.connect()
    for table in ("documents", "pages", "conversations"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


EDGE_CASE_DOCS = [
    make_doc(1, None),
    make_doc(2, ""),
    make_doc(3, " \t\r\n\x0b\x0c", lang=None),
    make_doc(4, "Word"),
    make_doc(5, "word", source=None),
    make_doc(6, "ÄRGER und\x1c\x85\x00 İ 😀 ΟΔΟΣ é", source="Zeit"),
    make_doc(7, "ärger und\x1c\x85\x00 İ 😀 ΟΔΟΣ é", source="Ähre"),
    make_doc(8, prose("long", 30_000)),
    make_doc(9, prose("repeated")),
    make_doc(9, prose("repeated")),
    make_doc(10, prose("one id")),
    make_doc(10, prose("two texts"), source=""),
    make_doc(11, prose("without id")),
    make_doc(None, prose("without id")),
    make_doc(None, prose("never an id"), source=None),
    make_doc(None, prose("never an id"), source=None),
    make_doc(-(2**63), prose("lowest")),
    make_doc(2**63 - 1, "\n" + prose("lowest").upper() + " "),
    (None, None, None, None, None),
]
