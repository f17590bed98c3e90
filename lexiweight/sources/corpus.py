"""From the folder listing and the scanned lines to documents and their text.

A document is a visible path of a listing, identified by
``(collection, file_name)``; its text is the lines of the path's ``file_id``.
Names starting with ``_`` or ``.`` are hidden, as a folder reader hides them,
and are not documents. The scan may deliver a chunk twice; such rows are exact
copies and each ``(file_id, byte_offset)`` counts once. Lines whose
``file_id`` no listing names are orphans and belong to no document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ("collection", "file_name")


def is_hidden(file_name: Column | str) -> Column:
    """True for names a folder reader skips: those starting with '_' or '.'."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return name.startswith("_") | name.startswith(".")


def visible_documents(listing: DataFrame) -> DataFrame:
    """``collection, file_name, file_id`` of every document of a listing."""
    return listing.filter(~is_hidden("file_name")).select("collection", "file_name", "file_id")


def distinct_lines(file_lines: DataFrame) -> DataFrame:
    """Each ``(file_id, byte_offset)`` once: re-delivered chunks are exact copies."""
    # Copies agree in every column, so a distinct over all three is the same
    # as keeping one row per key, and it runs as a hash aggregate, not a sort.
    return file_lines.select("file_id", "byte_offset", "line").distinct()


def document_lines(listing: DataFrame, file_lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``collection, file_name, byte_offset, line`` for every line of every document.

    Lines equal to the empty string are dropped unless ``keep_empty``;
    whitespace-only lines are kept, as a text scan keeps them.
    """
    lines = distinct_lines(file_lines)
    if not keep_empty:
        lines = lines.filter(F.col("line") != "")
    return lines.join(visible_documents(listing), "file_id").select(
        "collection", "file_name", "byte_offset", "line"
    )
