from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = (
    "band block count digest end kept key label lane n_words offset row rule salt score secrets "
    "shard size slot start"
).split()


@pytest.fixture(scope="session")
def documents(table):
    """Build a DataFrame from a dict or (doc_id, text[, source]) rows, adding ``CLASHING_COLUMNS``."""

    def build_documents(rows):
        rows = rows.items() if isinstance(rows, dict) else rows
        padded_rows = [
            (doc_id, text, None, *(source or [None]), None)
            for doc_id, text, *source in rows
        ]
        docs = table(
            padded_rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
        return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))

    return build_documents


@pytest.fixture(scope="session")
def tiny_texts(tiny_dir) -> dict[int, str]:
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    return dict(zip(docs["doc_id"], docs["text"]))
