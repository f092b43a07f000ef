"""Document keys and ordering shared by the operators that compare documents.

A document's composite key is ``doc_order`` (its ``doc_id``) and ``text_hash``. Rows with the same id and text are
therefore one document and get the same result. Different texts with the same id are separate documents ordered by
hash, and documents with a null id sort last.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from watchfloor.operators.joins import lookup_join

KEY_COLUMNS = ("doc_order", "text_hash")
KEY_SCHEMA = "doc_order bigint, text_hash bigint"

# A span is a contiguous range within a document, measured in words or bytes.
SPAN_COLUMNS = (*KEY_COLUMNS, "start", "length")
SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, length int"

_MAX_DOC_ORDER = 2**63 - 1


def select_with_doc_key(docs: DataFrame, *exprs: str) -> DataFrame:
    """Select the document key columns, followed by the SQL expressions ``exprs``."""
    return docs.selectExpr(
        f"coalesce(bigint(doc_id), {_MAX_DOC_ORDER}) AS doc_order",
        "xxhash64(text) AS text_hash",
        *exprs,
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def with_spans(keyed_docs: DataFrame, spans: DataFrame, how: str = "left") -> DataFrame:
    """Join each document's rows in ``spans`` onto ``keyed_docs`` as a ``spans`` array column, null if it has none.

    A document has no more spans than bytes, so the array is bounded by the document's size.
    """
    span_struct = struct(
        *(column for column in spans.columns if column not in KEY_COLUMNS)
    )
    return lookup_join(
        keyed_docs,
        spans.groupBy(*KEY_COLUMNS).agg(collect_list(span_struct).alias("spans")),
        KEY_COLUMNS,
        how,
    )


def flatten_spans(span_lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a chunk of the ``spans`` column into each span's parent row index and one array per span field."""
    spans = span_lists.flatten()
    row_indices = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, {
        field.name: spans.field(field.name).to_numpy(zero_copy_only=False)
        for field in spans.type
    }
