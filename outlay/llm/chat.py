"""Build chat training examples: one per assistant turn, with all earlier turns as context.

Each turn is serialized as `<turn>role<text>text</turn>` plus a newline. In roles and texts, `&` and
`<` are escaped as `&amp;` and `&lt;`, which prevents delimiter injection and is fully reversible.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from outlay.distributed.lookup import Lookup
from outlay.distributed.ranking import with_rank
from outlay.distributed.staging import stage
from outlay.functions.formulas import named_exprs, quoted
from outlay.llm.corpus import PARTITION_ID_EXPR, TEXT_BATCH_SIZE, slice_batches

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
ESCAPES = {"&": "&amp;", "<": "&lt;"}
# Longer conversations are split into parts of roughly this many code points.
PART_CHARS = 500_000

_TURN_PATTERN = re.compile(f"{OPEN}([^<]*){BODY}([^<]*){CLOSE}")
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_examples": pa.int64(),
    }
)


def build_prefix_examples(
    turns: DataFrame, keep_unanswered: bool = False, part_chars: int = PART_CHARS
) -> DataFrame:
    """Build one example per assistant turn in `turns` (`conv_id`, `turn`, `role`, `text`).

    Returns `conv_id`, `example` (zero-based), `n_examples`, `text`, `loss_start` and `loss_end`.
    The loss span is the code point range of the reply in `text`, the only part trained on. With
    `keep_unanswered`, a conversation that does not end in a reply gets a final example with an
    empty loss span, so that no turn is dropped.

    Each row is limited to roughly `part_chars` code points plus one turn. Longer examples span
    multiple rows, each with its `offset` in the example; only the last has a loss span.

    Turns are ordered by number (nulls last), then by role and text. Null roles and texts become
    empty strings. Duplicate rows are kept as separate turns, null IDs form one conversation, and
    empty input produces empty output. Other columns are ignored.
    """
    turns = turns.select(
        "turn",
        *named_exprs(
            conversation="named_struct('id', bigint(conv_id))",
            unnumbered="turn IS NULL",
            role="coalesce(role, '')",
            text="coalesce(text, '')",
        ),
    ).select("*", *named_exprs(chars=f"bigint(length({_render_turn('role', 'text')}))"))
    sizes = turns.groupBy("conversation").agg(
        *named_exprs(turns="count(*)", chars="sum(chars)")
    )
    oversized = Lookup.build(
        sizes.where(f"chars > {part_chars}"), ["conversation"], "turns"
    )
    parts = _build_single_parts(
        oversized.attach(turns, "anti", spread_by=PARTITION_ID_EXPR), keep_unanswered
    )
    if not oversized.is_empty:
        turns_to_split = oversized.attach(turns, "semi", spread_by=PARTITION_ID_EXPR)
        parts = parts.unionByName(
            _split_long_conversations(turns_to_split, keep_unanswered, part_chars)
        )
    return _expand_parts_to_examples(parts)


def summarize_round_trip(examples: DataFrame) -> DataFrame:
    """Parse `examples` back into turns and compute checksums for round-trip validation.

    Returns, per `conv_id`: `n_turns` and `turns_sha256` (role, newline, text, newline) of the last
    example; `loss_chars` and `loss_sha256` of all unescaped loss spans in order; and
    `formatted_chars` and `n_examples`. Conversations are hashed incrementally, one part at a time.
    """

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, TEXT_BATCH_SIZE)
            for row in batch.to_pylist()
        )
        summaries = (_summary(*group) for group in groupby(rows, itemgetter("conv_id")))
        for summary_batch in batched(summaries, TEXT_BATCH_SIZE):
            yield pa.record_batch(list(zip(*summary_batch)), schema=_SUMMARY_SCHEMA)

    is_last = "example = n_examples - 1"
    return (
        examples.where(f"{is_last} OR loss_end IS NOT NULL")
        .select(
            *("conv_id", "example", "offset"),
            *named_exprs(
                transcript=f"IF({is_last}, text, '')",
                reply="substring(text, loss_start + 1, loss_end - loss_start)",
                end="offset + length(text)",
            ),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "example", "offset")
        .mapInArrow(summarize_partition, from_arrow_schema(_SUMMARY_SCHEMA))
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse formatted `text` into one `(role, content)` pair per turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def unescape(text: str) -> str:
    for raw, escaped in reversed(ESCAPES.items()):
        text = text.replace(escaped, raw)
    return text


def _escape_expr(text: str) -> str:
    for raw, escaped in ESCAPES.items():
        text = f"replace({text}, {quoted(raw)}, {quoted(escaped)})"
    return text


def _render_turn(role: str, text: str) -> str:
    exprs = (
        quoted(OPEN),
        _escape_expr(role),
        quoted(BODY),
        _escape_expr(text),
        quoted(CLOSE),
    )
    return f"concat({', '.join(exprs)})"


def _collect_parts(
    turns: DataFrame, keys: list[str], offset_expr: str, keep_last_expr: str
) -> DataFrame:
    """Group turns by `keys` into parts, with the indices of the turns that end an example."""
    is_target = "turns[n].role = 'assistant' OR (closes AND n = size(turns) - 1)"
    sorted_turns_expr = f"sort_array(collect_list(struct({', '.join(_TURN_ORDER)})))"
    return (
        turns.groupBy(*keys)
        .agg(
            *named_exprs(
                turns=sorted_turns_expr, offset=offset_expr, closes=keep_last_expr
            )
        )
        .select(
            *("conversation", "offset", "turns"),
            *named_exprs(
                targets=f"filter(sequence(0, size(turns) - 1), n -> {is_target})"
            ),
        )
    )


def _build_single_parts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    parts = _collect_parts(turns, ["conversation"], "0L", str(keep_unanswered))
    return parts.select(
        "*", *named_exprs(first_example="0L", n_examples="bigint(size(targets))")
    )


def _split_long_conversations(
    turns: DataFrame, keep_unanswered: bool, part_chars: int
) -> DataFrame:
    """Split long conversations by range-partitioned running totals so no task holds a whole one."""
    numbered = stage(
        turns.select("*", *named_exprs(row_no="monotonically_increasing_id()"))
    )
    ranked_turns = with_rank(
        numbered, [*_TURN_ORDER, "row_no"], ["conversation"], "chars"
    )
    parts = _collect_parts(
        ranked_turns.select(
            "*", *named_exprs(part=f"(running_total - chars) DIV {part_chars}")
        ),
        ["conversation", "part"],
        "min(running_total - chars)",
        f"{keep_unanswered} AND bool_or(running_total = grand_total)",
    )
    ranked_parts = with_rank(
        stage(parts), ["offset"], ["conversation"], "size(targets)"
    ).select(
        *parts.columns,
        *named_exprs(
            first_example="running_total - size(targets)", n_examples="grand_total"
        ),
    )
    return ranked_parts.repartition("conversation", "offset")


def _expand_parts_to_examples(parts: DataFrame) -> DataFrame:
    """Emit each part truncated for examples that end in it, and whole as context for later ones."""
    prefix_expr = "slice(turns, 1, coalesce(target + 1, size(turns)))"
    text_expr = f"array_join(transform({prefix_expr}, t -> {_render_turn('t.role', 't.text')}), '')"
    reply_length = f"IF(turns[target].role = 'assistant', length({_escape_expr('turns[target].text')}), 0)"
    return (
        parts.where("first_example < n_examples")
        .selectExpr("*", "explode(sequence(first_example, n_examples - 1)) AS example")
        .select("*", *named_exprs(target="get(targets, int(example - first_example))"))
        .select("*", *named_exprs(text=text_expr))
        .select(
            "*",
            *named_exprs(
                loss_end=f"IF(target IS NULL, NULL, length(text) - {len(CLOSE)})"
            ),
        )
        .select(
            *named_exprs(conv_id="conversation.id"),
            *("example", "n_examples", "offset", "text"),
            *named_exprs(loss_start=f"loss_end - {reply_length}"),
            "loss_end",
        )
    )


def _summary(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_examples = 0
    for part in parts:
        for role, text in parse_turns(part["transcript"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        if part["reply"] is not None:
            reply = unescape(part["reply"])
            loss_hash.update(reply.encode())
            loss_chars += len(reply)
            formatted_chars += part["end"]
            n_examples += 1
    checksums = n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return conv_id, *checksums, formatted_chars, n_examples
