"""Applying a change feed to a folder listing.

The feed holds ``put`` (a new version replaces or creates a path) and
``delete`` rows. Changes are applied in ``changed_at`` order, ties broken by
``change_id``; arrival order does not matter, and a change delivered twice is
an exact copy, so it applies once. The state of a path after all changes is
therefore decided by its *last* change alone: a put leaves the path at that
version, a delete removes it. That makes the snapshot one aggregate per
changed path plus one join to the listing, with no ordering of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PATH = ("collection", "file_name")


def _as_of(changes: DataFrame, before: str | Column | None) -> DataFrame:
    if before is None:
        return changes
    bound = F.lit(before).cast("timestamp_ntz") if isinstance(before, str) else before
    return changes.filter(F.col("changed_at") < bound)


def last_changes(changes: DataFrame, before: str | Column | None = None) -> DataFrame:
    """``collection, file_name, change, file_id, changed_at`` of each path's last change.

    Only changes with ``changed_at < before`` count when ``before`` is given.
    The maximum is insensitive to copies, so re-deliveries need no dedupe.
    """
    last = (
        _as_of(changes, before)
        .groupBy(*PATH)
        .agg(F.max(F.struct("changed_at", "change_id", "change", "file_id")).alias("last"))
    )
    return last.select(
        *PATH,
        F.col("last.change").alias("change"),
        F.col("last.file_id").alias("file_id"),
        F.col("last.changed_at").alias("changed_at"),
    )


def snapshot(listing: DataFrame, changes: DataFrame, before: str | Column | None = None) -> DataFrame:
    """The listing after the changes: ``collection, file_name, file_id, modified_at``.

    Hidden names stay in the snapshot; documents are chosen from it later.
    """
    last = last_changes(changes, before).select(
        *PATH,
        F.col("change").alias("_change"),
        F.col("file_id").alias("_file_id"),
        F.col("changed_at").alias("_changed_at"),
    )
    merged = listing.select(*PATH, "file_id", "modified_at").join(last, list(PATH), "full_outer")
    return merged.filter(F.col("_change").isNull() | (F.col("_change") == "put")).select(
        *PATH,
        F.when(F.col("_change").isNull(), F.col("file_id")).otherwise(F.col("_file_id")).alias("file_id"),
        F.when(F.col("_change").isNull(), F.col("modified_at")).otherwise(F.col("_changed_at")).alias("modified_at"),
    )


def changed_paths(changes: DataFrame) -> DataFrame:
    """``collection, file_name`` of every path the feed names."""
    return changes.select(*PATH).distinct()


def presence_changes(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """``collection, file_name, changed_at, delta`` for every change that adds or removes a path.

    ``delta`` is +1 when a path appears and -1 when it disappears; puts over
    an existing path and deletes of an absent path give no row. The window
    runs per path over that path's own changes only.
    """
    listed = listing.select(*PATH).withColumn("_listed", F.lit(True))
    feed = changes.select(*PATH, "change_id", "changed_at", "change").distinct()
    ordered = feed.join(listed, list(PATH), "left").withColumn("_present", F.col("change") == "put")
    path_order = Window.partitionBy(*PATH).orderBy("changed_at", "change_id")
    before = F.coalesce(
        F.lag("_present").over(path_order), F.coalesce(F.col("_listed"), F.lit(False))
    )
    with_delta = ordered.withColumn(
        "delta", F.col("_present").cast("int") - before.cast("int")
    )
    return with_delta.filter(F.col("delta") != 0).select(*PATH, "changed_at", "delta")
