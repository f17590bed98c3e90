"""From raw documents to sampled token sequences: the stages that prepare a training corpus.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``folder`` is the
table folder that also holds ``labels``. All stages but the last return the columns of
``documents``. ``run`` writes each stage's result to the shared work folder and gives it
to the next stage, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.llm import line_dedup, mixing, near_duplicates, pieces, quality
from lexiweight.session import materialize
from lexiweight.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs, quality.trusted_ids(spark.read.parquet(table_path(folder, "labels"))))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; those that had nothing else go."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    left = cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    renewed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[renewed.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for, shuffled."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled segmentations of every document into pieces."""
    return pieces.encode_documents(docs, pieces.read_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
