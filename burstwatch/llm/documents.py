"""Column expressions for reading and identifying documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

# IDs may be null or duplicated, so documents use a composite key of ID and text hash.
DOCUMENT_KEY = ("doc_order", "text_hash")
_NULL_ID_SORT_KEY = 2**63 - 1


def whole_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns. Both are non-null, and missing IDs sort last."""
    doc_order = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY))
    return [doc_order.alias("doc_order"), xxhash64(whole_text()).alias("text_hash")]


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Add the document key and nest input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), struct("*").alias("row"))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``wrap_documents(docs)`` with the arrays in ``findings`` on the document key.

    A shuffle hash join avoids sorting the texts. Broadcasting is never used: Spark would decide by
    on-disk size, which is unreliable because the arrays of duplicate documents compress so well.
    """
    return wrap_documents(docs).join(
        findings.hint("shuffle_hash"), list(DOCUMENT_KEY), "left"
    )
