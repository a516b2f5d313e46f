"""Queries that run each corpus operator on an input folder with its production parameters."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from outlay.functions.formulas import named_exprs
from outlay.functions.literals import create_literal_df
from outlay.llm.decontamination import find_leaks
from outlay.llm.exact_dedup import exact_duplicates
from outlay.llm.line_dedup import deduplicate_lines
from outlay.llm.near_dedup import near_duplicates
from outlay.llm.packing import pack_documents
from outlay.llm.quality import quality_scores
from outlay.llm.secrets import find_secrets
from outlay.llm.sharding import assign_shards
from outlay.llm.shingles import Similarity
from outlay.llm.url_filter import judge_urls
from outlay.sources.inputs import InputFolder

NUM_SHARDS = 8
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
MIN_QUALITY = 0.3
# Hold out 20% of the documents, plus those with a null id, from training.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the query `name`."""
    return files(__package__).joinpath(f"{name}.sql").read_text("utf-8")


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels, excluding the held-out fold."""
    labels = InputFolder(spark, data_dir).table("labels")
    return labels.filter(f"NOT {IS_HELD_OUT}").select(
        "doc_id", *named_exprs(label="quality")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of their word bigrams."""
    clusters = near_duplicates(
        _load_documents(spark, data_dir), Similarity(words=2, percent=80)
    )
    return clusters.select(
        "doc_id",
        "n_shingles",
        "component_id",
        *named_exprs(kept="coalesce(doc_id = component_id, kept)"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, co-locating identical texts."""
    stat_exprs = {"size": "octet_length(text) + 1L", "text_crc32": "crc32(text)"}
    return assign_shards(
        _load_documents(spark, data_dir), NUM_SHARDS, figures=stat_exprs
    ).selectExpr(
        "doc_id",
        *stat_exprs,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page."""
    rules = create_literal_df(
        spark, URL_RULES, dict.fromkeys(("host", "path", "verdict"), "string")
    )
    return judge_urls(InputFolder(spark, data_dir).table("pages"), rules)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the strong spans."""

    def format_spans_expr(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in ("assign", "access", "hex")
    }
    strong_expr = format_spans_expr("filter(spans, s -> s.strong)")
    return find_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *named_exprs(
            **count_exprs,
            base_sha256=f"sha2({strong_expr}, 256)",
            spans=format_spans_expr("spans"),
        ),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with lines within edit distance 2 of an earlier line removed."""
    return deduplicate_lines(_load_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(
        _load_documents(spark, data_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the leaked items and token counts."""
    benchmark = InputFolder(spark, data_dir).table("benchmark")
    return find_leaks(_load_documents(spark, data_dir), benchmark).select(
        *("doc_id", "contaminated"),
        *named_exprs(
            n_leaks="bigint(size(leaks))",
            n_reparameterised="bigint(size(filter(leaks, leak -> leak.changed > 0)))",
            leaked_tokens="aggregate(leaks.tokens, 0L, (total, tokens) -> total + tokens)",
            leaks="to_json(leaks)",
        ),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and flag the one to keep."""
    return exact_duplicates(_load_documents(spark, data_dir)).drop("row_key")


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score, predicted label and held-out flag for each document."""
    scores = quality_scores(
        _load_documents(spark, data_dir), load_training_labels(spark, data_dir)
    )
    return scores.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir).table("documents")
