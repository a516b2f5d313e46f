"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input folder containing `labels`
and `benchmark`. All but the last preserve the input columns, regardless of their names. Every stage
processes the full text, treats null text as empty, evaluates rows with null or duplicate ids on
their own text, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.distributed.staging import release, self_contained
from outlay.llm.corpus import filter_by_verdict
from outlay.llm.decontamination import find_leaks
from outlay.llm.exact_dedup import exact_duplicates
from outlay.llm.near_dedup import near_duplicates
from outlay.llm.packing import pack_documents
from outlay.llm.quality import quality_scores
from outlay.llm.queries import (
    END_OF_DOCUMENT,
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    load_training_labels,
)
from outlay.llm.shingles import Similarity
from outlay.sources.inputs import InputFolder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score. Duplicate rows score the same; without labels, all rows are kept."""
    scores = quality_scores(docs, load_training_labels(spark, sf_dir))
    return filter_by_verdict(docs, scores, f"score >= {MIN_QUALITY}D")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    All empty texts count as duplicates of each other, and identical rows are reduced to one.
    """
    return filter_by_verdict(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster sharing 80 percent of five-word shingles.

    Texts with no words never match and are always kept.
    """
    return filter_by_verdict(
        docs, near_duplicates(docs, Similarity(words=5, percent=80))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, including duplicate rows. Keep empty texts."""
    leaks = find_leaks(docs, InputFolder(spark, sf_dir).table("benchmark"))
    return filter_by_verdict(docs, leaks, "NOT contaminated")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the sequences. Empty text yields one end token."""
    return pack_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, storing each result in the shared checkpoint directory."""
    docs = InputFolder(spark, sf_dir).table("documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = self_contained(stage_fn)(spark, docs, sf_dir)
        release(previous_docs)
    return docs
