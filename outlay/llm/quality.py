"""Document quality scoring with boosted trees over text statistics.

The texts are scanned once to extract features. The model is trained on a bounded sample of the
labelled rows and then scores all rows on the executors.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import self_contained, stage, stage_with_metrics
from outlay.functions.formulas import named_exprs
from outlay.llm.boosting import BoostingParams, FlatTrees, fit
from outlay.llm.corpus import PARTITION_ID_EXPR, with_row_key, map_texts

MAX_TRAINING_ROWS = 50_000
# Size in bytes of the windows used to measure peak symbol density.
WINDOW_SIZE = 256

PROSE_PUNCTUATION = ".,;:?'\"()-"
SYMBOLS = "".join(char for char in string.punctuation if char not in PROSE_PUNCTUATION)
SENTENCE_ENDS = (b".", b"?", b'"')


def _build_byte_mask(members: str) -> np.ndarray:
    return np.isin(np.arange(256), list(members.encode()))


_SYMBOL_MASK = _build_byte_mask(SYMBOLS)
_BYTE_CLASS_MASKS = np.array(
    [
        *map(
            _build_byte_mask,
            (
                string.ascii_uppercase,
                string.digits,
                PROSE_PUNCTUATION,
                string.whitespace,
            ),
        ),
        _SYMBOL_MASK,
        np.arange(256) >= 128,
    ],
    float,
)


class TextStatistics(NamedTuple):
    """Model features for one text. Undefined ratios are 0, so an empty text is all zeros."""

    n_bytes: float
    n_words: float
    word_length: float
    distinct_words: float
    vocabulary_growth: float
    commonest_word: float
    short_words: float
    words_per_line: float
    repeated_lines: float
    finished_lines: float
    compressed_size: float
    byte_entropy: float
    densest_symbols: float
    capitals: float
    digits: float
    prose_marks: float
    whitespace: float
    symbols: float
    non_ascii: float


def compute_text_statistics(text: bytes) -> TextStatistics:
    """Compute the statistics of a full UTF-8 text."""
    byte_values = np.frombuffer(text, np.uint8)
    size = max(len(text), 1)
    byte_freqs = np.bincount(byte_values, minlength=256) / size
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = text.lower().split()
    n_words = max(len(words), 1)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_lines = max(len(lines), 1)
    symbols_per_window = np.bincount(
        np.flatnonzero(_SYMBOL_MASK[byte_values]) // WINDOW_SIZE, minlength=1
    )
    return TextStatistics(
        len(text),
        len(words),
        word_lengths.sum() / n_words,
        len(word_counts) / n_words,
        math.log1p(len(word_counts)) / math.log1p(n_words),
        max(word_counts.values(), default=0) / n_words,
        np.count_nonzero((word_lengths >= 2) & (word_lengths <= 3)) / n_words,
        len(words) / n_lines,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith(SENTENCE_ENDS) for line in lines) / n_lines,
        len(zlib.compress(text, 1)) / size if text else 0,
        -(nonzero_freqs @ np.log2(nonzero_freqs)),
        symbols_per_window.max() / min(size, WINDOW_SIZE),
        *(_BYTE_CLASS_MASKS @ byte_freqs),
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `row_key` and the `statistics` feature array for each row."""
    return map_texts(
        with_row_key(docs),
        lambda text: (compute_text_statistics(text),),
        "statistics array<float>",
    )


def fit_classifier(
    statistics: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> FlatTrees:
    """Fit boosted trees on at most `max_training_rows` labelled rows, sampled by row hash."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    label_lookup = Lookup.build(
        valid_labels.groupBy("doc_id").agg(*named_exprs(label="avg(label)")), ["doc_id"]
    )
    examples = label_lookup.attach(statistics, spread_by=PARTITION_ID_EXPR).select(
        "statistics",
        "label",
        *named_exprs(draw="pmod(xxhash64(row_key), 1000000007) / 1000000007"),
    )
    examples, metrics = stage_with_metrics(examples.distinct(), rows="count(*)")
    # Pre-filter so that tasks do not send rows that the global limit would discard.
    fraction = 2 * max_training_rows / max(metrics["rows"], 1)
    candidates = examples.filter(examples.draw < fraction)
    sample = candidates.orderBy("draw").limit(max_training_rows).toArrow()
    features = _to_feature_matrix(sample["statistics"].combine_chunks())
    return fit(features, sample["label"].to_numpy(), boosting)


def classify(statistics: DataFrame, model: FlatTrees) -> DataFrame:
    """Replace the `statistics` column with the `score` predicted by `model`."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probability(_to_feature_matrix(batch["statistics"]))
            yield batch.drop_columns("statistics").append_column(
                "score", pa.array(scores)
            )

    schema = (
        statistics.drop("statistics")
        .select("*", *named_exprs(score="double(NULL)"))
        .schema
    )
    return statistics.mapInArrow(score_batches, schema)


@self_contained
def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Return `doc_id`, `row_key` and `score`, the probability that `label` is 1, for each row.

    `labels` has `doc_id` and `label` (0 or 1); at most `max_training_rows` are used for training.
    A score depends only on the full text, so duplicate rows get the same score. Null text is
    scored as empty. Null labels and null ids are excluded from training, and multiple labels for
    one id are averaged. Without labels every score is 0.5. Empty `docs` returns an empty result.
    Other columns are ignored.
    """
    statistics = stage(compute_document_statistics(docs))
    return classify(
        statistics, fit_classifier(statistics, labels, max_training_rows, boosting)
    )


def _to_feature_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(TextStatistics._fields))
