"""Secret scanning that links the parts of a credential, using only DataFrame functions.

A credential has up to three parts: an identifier, a secret and the endpoint that accepts them.
Strong (high-confidence) matches are always reported. Weak matches, such as a username, a
random-looking string or an address, are reported only if an interval join finds a complementary
part nearby in the same scope. Scopes are delimited by blank lines and `[section]` headers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.distributed.staging import self_contained, stage
from outlay.functions.formulas import named_exprs, quoted
from outlay.functions.literals import struct_array_literal
from outlay.llm.corpus import with_row_key

# Maximum distance, in code points, between the start offsets of two parts of a credential.
MAX_LINK_DISTANCE = 300


@dataclass(frozen=True)
class Detector:
    """A regex whose capture `group` is the span to report. That group must end the match.

    Matches are leftmost and non-overlapping. Spans that do not match `accept` are then dropped.
    """

    kind: str
    part: str
    pattern: str
    group: int = 0
    accept: str = ""
    strong: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        accept="^.{6}",
        strong=True,
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{16,}", strong=True),
    Detector("hex", "secret", "[0-9a-f]{24,}", strong=True),
    Detector(
        "account",
        "identifier",
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|key|app)_?id){_ASSIGNMENT_PATTERN}([\w.@-]{{3,}})",
        group=1,
    ),
    Detector(
        "phrase",
        "secret",
        rf"""(?i)(?<![a-z])(?:pwd|pin|pass(?:phrase|word|wd)?){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
        group=1,
    ),
    Detector(
        "opaque",
        "secret",
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}",
        accept=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)",
    ),
    Detector(
        "endpoint",
        "endpoint",
        r"(?<![a-z+])[a-z+]{2,16}+://[^\s\"'<>]+|(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?(?!\d)",
    ),
)
_SCOPE_END = Detector("scope_end", "", r"\n[\x20\t\r]*+(?:\n|\[[\w\x20.-]{1,80}\])")


@self_contained
def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `row_key` and `spans` for each row, with spans sorted by start and detector.

    A span has `start`, `end` (zero-based code points, end exclusive), `kind`, `part`, `strong` and
    `linked`. Two parts are linked if exactly one is a secret, they share a scope, do not overlap
    and start at most `reach` apart. A weak span is reported only if it is linked and no strong
    span has the same offsets.

    Texts are scanned in full, regardless of length. Null and empty texts have no spans. Each input
    row is processed independently, including rows with null or duplicate ids. Empty input returns
    an empty result. Other columns are ignored.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    detectors = [*detectors, _SCOPE_END]
    matches = stage(_find_matches(with_row_key(docs), detectors))
    parts = stage(_locate_matches(matches, detectors))
    span_expr = "struct(start, detector, end, kind, part, strong, linked)"
    spans = (
        _flag_linked_parts(parts, reach)
        .filter("strong OR (linked AND NOT shadowed)")
        .groupBy("row_no")
        .agg(*named_exprs(spans=f"sort_array(collect_list({span_expr}))"))
    )
    spans_col = F.transform(
        F.coalesce("spans", F.array()), lambda span: span.dropFields("detector")
    )
    doc_keys = matches.select("row_no", "doc_id", "row_key")
    return doc_keys.join(spans, "row_no", "left").select(
        "doc_id", "row_key", spans_col.alias("spans")
    )


def _find_matches(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return the `advance`, `size` and `accepted` flag of every match, per row and detector.

    Spark does not return match offsets, so they are derived from `advance`, the length of the
    segment from the end of the previous match to the end of this one. Only texts with a match are
    scanned a second time to extract these segments.
    """
    value_exprs, match_exprs = {}, []
    for index, detector in enumerate(detectors):
        values_col = f"found_{index}"
        value_exprs[values_col] = (
            f"regexp_extract_all(text, {quoted(detector.pattern)}, {detector.group})"
        )
        segment_pattern = quoted(rf"\G(?s:.*?)(?:{detector.pattern})")
        segments_expr = f"IF(size({values_col}) = 0, {values_col}, regexp_extract_all(text, {segment_pattern}, 0))"
        match_exprs.append(
            f"zip_with({segments_expr}, {values_col}, (stretch, value) -> struct(length(stretch) AS advance,"
            f" length(value) AS size, value RLIKE {quoted(detector.accept)} AS accepted))"
        )
    return docs.select("*", *named_exprs(**value_exprs)).select(
        "doc_id",
        "row_key",
        *named_exprs(
            row_no="monotonically_increasing_id()",
            matches=f"array({', '.join(match_exprs)})",
        ),
    )


def _locate_matches(matches: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per accepted match, with its offsets and `scope` index."""
    detector_metadata = struct_array_literal(
        [(detector.kind, detector.part, detector.strong) for detector in detectors],
        {"kind": "string", "part": "string", "strong": "boolean"},
    )
    return (
        matches.selectExpr("row_no", "posexplode(matches) AS (detector, steps)")
        .selectExpr("row_no", "detector", "posexplode(steps) AS (number, step)")
        .repartition("row_no")
        .select(
            *("row_no", "detector", "step.size", "step.accepted"),
            *named_exprs(
                end="sum(step.advance) OVER (PARTITION BY row_no, detector ORDER BY number)",
                traits=f"{detector_metadata}[detector]",
            ),
        )
        .filter("accepted")
        .select(
            "row_no", "detector", "end", "traits.*", *named_exprs(start="end - size")
        )
        .select(
            "*",
            *named_exprs(
                scope="count_if(part = '') OVER (PARTITION BY row_no ORDER BY start)",
                shadowed="bool_or(strong) OVER (PARTITION BY row_no, start, end)",
            ),
        )
        .filter("part != ''")
    )


def _flag_linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Add a `linked` flag to `parts`. Bins of width `reach` limit the range join's candidates."""
    bin_expr = f"start DIV {reach}"
    probes = parts.select("*", *named_exprs(cell=bin_expr)).alias("own")
    candidates = parts.select(
        "*", *named_exprs(cell=f"explode(sequence({bin_expr} - 1, {bin_expr} + 1))")
    )
    join_condition = F.expr(
        f"""own.row_no = other.row_no AND own.scope = other.scope AND own.cell = other.cell
        AND (own.part = 'secret') = (other.part != 'secret')
        AND abs(own.start - other.start) <= {reach}
        AND (own.end <= other.start OR other.end <= own.start)"""
    )
    join_keys = ["row_no", "detector", "start"]
    linked = probes.join(candidates.alias("other"), join_condition, "semi")
    linked_flags = linked.select(*join_keys, *named_exprs(linked="true"))
    return parts.join(linked_flags, join_keys, "left").fillna({"linked": False})
