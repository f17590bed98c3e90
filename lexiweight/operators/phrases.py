"""Two-word phrases: neighbouring terms of a document and how far they exceed chance.

Neighbours are counted across line breaks, yet no document has to fit into one
task: a text is cut into segments by byte offset, a segment is put in order on
its own, and only its first and last term are compared with other segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiweight.functions.text import term_array
from lexiweight.operators.stats import attach
from lexiweight.session import materialize

# Lines whose offsets fall into the same stretch of this many bytes are put in order together.
SEGMENT_BYTES = 256 * 1024


def ordered_terms(file_lines: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """``file_id, segment, terms``: the terms of each segment of a file in text order.

    A chunk delivered twice falls into the same segment and counts once.
    """
    lines = file_lines.groupBy("file_id", F.floor(F.col("byte_offset") / segment_bytes).alias("segment")).agg(
        F.array_sort(F.collect_set(F.struct("byte_offset", "line"))).alias("lines")
    )
    return lines.select("file_id", "segment", term_array(F.array_join("lines.line", "\n")).alias("terms"))


def neighbouring_terms(segments: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """``text_cols, first_term, second_term`` for every two consecutive tokens with non-empty terms.

    ``segments`` holds ``text_cols, segment, terms`` and is read twice. Segments without
    tokens do not separate their neighbours.
    """
    filled = segments.filter(F.size("terms") > 0)
    pair = F.zip_with(
        F.slice("terms", 1, F.size("terms") - 1),
        F.slice("terms", 2, F.size("terms")),
        lambda first, second: F.struct(first.alias("first_term"), second.alias("second_term")),
    )
    within = filled.select(*text_cols, F.inline(pair))
    in_order = Window.partitionBy(*text_cols).orderBy("segment")
    edges = filled.select(
        *text_cols, "segment", F.element_at("terms", -1).alias("last_term"), F.element_at("terms", 1).alias("second_term")
    )
    across = edges.select(*text_cols, F.lag("last_term").over(in_order).alias("first_term"), "second_term")
    return within.unionByName(across).filter((F.col("first_term") != "") & (F.col("second_term") != ""))


def phrase_weights(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``group_cols, first_term, second_term, n, weight`` from one row per occurrence of a pair.

    ``weight = n * ln(n * n_all / (n_first * n_second))``: the occurrences times the logarithm of
    how much more often the terms stand together than if each chose its neighbour by chance.
    """
    groups = list(group_cols)
    counts = pairs.groupBy(*groups, "first_term", "second_term").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, "phrases")
    weighted = counts
    for place in ("first", "second"):
        totals = counts.groupBy(*groups, f"{place}_term").agg(
            F.sum("n").alias(f"n_{place}"), F.count(F.lit(1)).alias("_phrases")
        )
        if place == "first":
            # The size of the group travels with the terms, so that a group never lands in one task.
            totals = totals.join(counts.groupBy(*groups).agg(F.sum("n").alias("n_all")), groups)
        weighted = attach(weighted, totals, [*groups, f"{place}_term"], "_phrases").drop("_phrases")
    by_chance = F.col("n_first").cast("double") * F.col("n_second") / F.col("n_all")
    return weighted.select(
        *groups, "first_term", "second_term", "n", (F.col("n") * F.ln(F.col("n") / by_chance)).alias("weight")
    )
