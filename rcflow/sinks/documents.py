"""Storing documents: a row is a whole document, which can take hundreds of megabytes."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: A reader loads up to some thousand rows of a row group at once, so a group has four documents at most and ends at
#: 1 MB (compressed). That is looked at after each row; by default, the first hundred rows are one group whatever their size.
_FEW_ROWS = {
    "parquet.block.row.count.limit": 4,
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_documents(docs: DataFrame, path: str) -> None:
    """Stores documents in place of those at ``path``, so that a task that reads them holds few at a time."""
    docs.write.mode("overwrite").options(**_FEW_ROWS).parquet(path, compression="zstd")
