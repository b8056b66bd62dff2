"""From raw documents to training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last returns token sequences. ``run`` writes every
stage's result to the shared folder and reads it again, so that a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.chunk_dedup import drop_repeated_passages
from sluice.llm.jaccard_join import jaccard_groups
from sluice.llm.packing import pack_binary
from sluice.llm.site_lines import drop_site_boilerplate
from sluice.llm.toxicity import score_toxicity, train_toxicity
from sluice.plans.tables import table
from sluice.session import work_dir


def _with_text_of(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the character count of the new texts."""
    counted = changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed
    return counted.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels finds toxic go; without labels of both kinds all stay."""
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    if not len(model.slots):
        return docs
    score = "score_" + "_".join(docs.columns)
    return score_toxicity(docs, model, out=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that a source repeats on many documents go."""
    return _with_text_of(drop_site_boilerplate(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays, the one with the smallest id."""
    copies = jaccard_groups(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that an earlier document holds go; the documents stay."""
    return _with_text_of(drop_repeated_passages(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences whose lengths are powers of two, none across documents; documents without text have none."""
    return pack_binary(docs.where("text != ''"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near copies", drop_near_copies),
    ("shared passages", drop_shared_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
