"""Builders for small test corpora. All texts, labels and pages in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_TEXT, _LONG = pa.string(), pa.int64()
_COLUMNS = {
    "documents": dict(doc_id=_LONG, text=_TEXT, lang=_TEXT),
    "labels": dict(doc_id=_LONG, quality=pa.int32(), toxic=pa.int32()),
    "benchmark": dict(item_id=_LONG, text=_TEXT),
    "pages": dict(page_id=_LONG, url=_TEXT, html=_TEXT),
}
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    row doc_order text_hash text_id size class first verdict keep lot is_target cuts left span start
    candidates hits n_hit words shingle rank ids count word payload digest segments _salt a.b
""".split()
SYLLABLES = "ka ti lo men sur pa ven ri dos ul bre chi fa go ne wist".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate sentences of about ten synthetic words. Short words recur frequently."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words).rstrip(".") + "."
    )


# Nulls, blanks, unusual characters, a very long text, duplicate rows and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (None, None),
    (None, generate_text(900, 40)),
    (-(2**63), ""),
    (-7, " \t\r\n\x0b\x0c"),
    (9001, None),
    (9002, "x"),
    (9003, "ÀB İ ẞ\u00a0a\u2028b\x00c\x1cd 😀 漢字。 e\u0301"),
    (9004, generate_text(901, 60_000)),
    (9005, "w" * 30_000),
    (9006, generate_text(902, 50)),
    (9006, generate_text(902, 50)),
    (2**63 - 2, generate_text(903, 30)),
    (2**63 - 2, generate_text(904, 30)),
]


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def table(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a DataFrame with three partitions. Missing trailing values in a row become null."""
    return spark.createDataFrame(_arrow_table(table_name, rows)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to a directory as Parquet. Omitted tables are written empty."""
    for name in _COLUMNS:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(_COLUMNS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
