"""Finding benchmark items in a corpus, also where their numbers, names or units were changed.

Both sides become templates, in which such tokens are typed placeholders. Every window of every
template is hashed and joined, and the hits of one document and item at one shift form a passage.
A long enough passage is a leak if its slots are filled consistently, as they are when someone
re-parameterises a question. DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import self_contained
from outlay.functions.formulas import case_when, named_exprs, is_in, quoted
from outlay.llm.corpus import PARTITION_ID_EXPR, with_row_key

WORD, NUMBER, NAME, UNIT = range(4)
BLOCK_PLACES = 64

# Units of length, mass, volume, time, temperature and money. Names also count with a final s.
UNIT_NAMES = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile "
    "milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre gallon "
    "second minute hour day week month year degree cent dollar euro"
).split()
UNIT_SYMBOLS = (
    "mm cm m km inch inches foot feet ft mph mg g kg oz lb lbs ml l ms sec min hr celsius "
    "fahrenheit percent % ° $ € £ ¥"
).split()

# Chinese and Japanese are written without spaces, so each character is a token.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]+|[0-9]++(?:[.,][0-9]++)*+|[{_CJK_RANGES}\p{{N}}%°$€£¥]"


@dataclass(frozen=True)
class MatchConfig:
    """When a passage is long enough to be a leak.

    It must cover `min_tokens` tokens of an item, or `min_share` of a shorter one. A `window` with
    fewer than `min_words` ordinary words says too little as a template and must match verbatim.
    An item shorter than a window must occur whole; one below `min_words` tokens cannot be told
    from chance and is not searched for.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_share: float = 0.8


@self_contained
def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """`doc_id`, `row_key`, `contaminated` and `leaks` for each row of `docs`.

    `benchmark` has `item_id` and `text`. Each leak has the `item_id`, its first token's position
    (`start`), the number of matching `tokens`, and how many slots were `changed`. Case and
    punctuation do not matter. Slots are consistent if equal values of the item stay equal, and
    different names and units stay different. A long enough verbatim run is a leak regardless.

    Texts of any length are searched whole. Null and empty texts, on either side, match nothing.
    Every input row is answered, also with a null or repeated id; repeated items count once. An
    empty benchmark leaves all rows clean, and no documents give no rows. Other columns are ignored.
    """
    items = _build_item_lookup(benchmark, matching)
    documents = with_row_key(docs)
    passages = Lookup.build(
        _find_candidate_passages(documents, items, matching), ["row_key"]
    )
    joined = passages.attach(documents, "left", spread_by=PARTITION_ID_EXPR)
    suspects = _encode_tokens(
        joined.withColumn("text", F.expr("IF(passages IS NULL, NULL, text)"))
    )
    suspects = suspects.selectExpr(
        *("doc_id", "row_key", "coalesce(passages, array()) AS passages"),
        # A generator encodes each text once; a projection could be inlined into the lambdas.
        "explode(array(codes)) AS codes",
    )
    return _verify_leaks(suspects).select(
        "doc_id", "row_key", *named_exprs(contaminated="size(leaks) > 0"), "leaks"
    )


def _tokenize(text: str) -> str:
    """The words, numbers and signs of `text`. Capitals have no ß, so it is spelt out."""
    return (
        f"regexp_extract_all(replace({text}, 'ß', 'ss'), {quoted(_TOKEN_PATTERN)}, 0)"
    )


def _encode_tokens(texts: DataFrame) -> DataFrame:
    """`texts` with `text` replaced by its `codes`: per token, a hash of it above two kind bits."""
    units = [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
    kind = case_when(
        [
            ("value < ':' AND value >= '0'", str(NUMBER)),
            (is_in("value", units), str(UNIT)),
            (r"token != value AND token RLIKE r'^\p{Lu}\p{M}*\p{Ll}'", str(NAME)),
        ],
        str(WORD),
    )
    values = "transform(tokens, token -> lower(token))"
    codes = f"zip_with(tokens, {values}, (token, value) -> shiftleft(xxhash64(value), 2) + {kind})"
    tokenised = texts.select("*", *named_exprs(tokens=_tokenize("text")))
    return tokenised.select("*", *named_exprs(codes=codes)).drop("text", "tokens")


def _token_kind(code: str) -> str:
    return f"({code} & 3)"


def _token_hash(code: str) -> str:
    return f"shiftright({code}, 2)"


def _hash_windows(
    texts: DataFrame, owner: str, widths: Sequence[int], matching: MatchConfig
) -> DataFrame:
    """Per `owner` and `place`, the hash of each `window` as written and, with slots, as a template.

    What looks like a name depends on case; the first hash finds a copy whatever its case. A text
    gets windows of its own `width` or, if that is null, of all `widths`. They are hashed in
    generated code, one row per place, from overlapping blocks that keep those rows small.
    """
    hashes = []
    for width in widths:
        codes = [f"code_{step}" for step in range(width)]
        fits = f"{codes[-1]} IS NOT NULL AND coalesce(width = {width}, true)"
        words = " + ".join(f"int({_token_kind(code)} = {WORD})" for code in codes)
        symbols = (
            f"IF({_token_kind(code)} = {WORD}, {_token_hash(code)}, {_token_kind(code)})"
            for code in codes
        )
        is_template = f"{fits} AND {words} BETWEEN {matching.min_words} AND {width - 1}"
        hashes.append(
            f"IF({fits}, xxhash64({', '.join(map(_token_hash, codes))}), NULL)"
        )
        hashes.append(f"IF({is_template}, xxhash64({', '.join(symbols)}), NULL)")

    block = f"struct(start, slice(codes, start + 1, {BLOCK_PLACES + max(widths) - 1}))"
    blocks = f"transform(sequence(0, size(codes), {BLOCK_PLACES}), start -> {block})"
    ahead = {f"code_{step}": f"get(block, at + {step})" for step in range(max(widths))}
    return (
        _encode_tokens(texts)
        .selectExpr(owner, "width", f"inline({blocks}) AS (start, block)")
        .selectExpr("*", f"explode(sequence(0, {BLOCK_PLACES - 1})) AS at")
        .select(owner, "width", *named_exprs(place="start + at", **ahead))
        .selectExpr(owner, "place", f"explode(array({', '.join(hashes)})) AS window")
        .filter("window IS NOT NULL")
    )


def _build_item_lookup(benchmark: DataFrame, matching: MatchConfig) -> Lookup:
    texts = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("*", *named_exprs(wording="text"))
    )
    needed = f"least({matching.min_tokens}, ceil({matching.min_share} * size(codes)))"
    items = (
        _encode_tokens(texts)
        .filter(f"size(codes) >= {matching.min_words}")
        .select(
            "*",
            *named_exprs(
                item_no="monotonically_increasing_id()",
                width=f"least({matching.window}, size(codes))",
                needed=needed,
            ),
        )
    )
    return Lookup.build(items, ["item_no"], widths="collect_set(width)")


def _build_item_window_lookup(
    items: DataFrame, widths: Sequence[int], matching: MatchConfig
) -> Lookup:
    """The windows of each item as written, and as it looks where case does not mark names."""
    forms = items.selectExpr(
        "item_no", "width", "explode(array(wording, lower(wording))) AS text"
    )
    windows = _hash_windows(forms, "item_no", widths, matching).distinct()
    return Lookup.build(windows.withColumnRenamed("place", "item_place"), ["window"])


def _find_candidate_passages(
    documents: DataFrame, items: Lookup, matching: MatchConfig
) -> DataFrame:
    """Per `row_key`, the long enough `passages`, each with the item's token at each place."""
    widths = sorted(items.measured["widths"]) or [matching.window]
    texts = documents.select("row_key", "text", *named_exprs(width="int(NULL)"))
    hits = _build_item_window_lookup(items.table, widths, matching).sift(
        _hash_windows(texts, "row_key", widths, matching), spread_by="row_key, place"
    )
    aligned = hits.groupBy(
        "row_key", "item_no", *named_exprs(shift="place - item_place")
    ).agg(*named_exprs(starts="sort_array(collect_set(item_place))"))
    covered = (
        "array_distinct(flatten(transform(starts, at -> sequence(at, at + width - 1))))"
    )
    expected = (
        f"struct(at + shift AS place, {_token_kind('codes[at]')} AS kind,"
        f" {_token_hash('codes[at]')} AS expected)"
    )
    passage = f"struct(item_id, needed, transform(covered, at -> {expected}) AS cells)"
    return (
        items.attach(aligned, spread_by="row_key, shift")
        .select("*", *named_exprs(covered=covered))
        .filter("size(covered) >= needed")
        .groupBy("row_key")
        .agg(*named_exprs(passages=f"collect_list({passage})"))
    )


def _verify_leaks(suspects: DataFrame) -> DataFrame:
    """`suspects` with the `leaks` among their `passages`, given the document's own `codes`."""
    cell = (
        f"struct(c.place, c.kind, c.expected, {_token_hash('codes[c.place]')} AS found)"
    )
    filled = f"struct(p.item_id, p.needed, transform(p.cells, c -> {cell}) AS cells)"

    def variety(kinds: tuple[int, ...], value: str) -> str:
        slots = f"filter(p.cells, c -> c.kind IN {kinds})"
        return f"size(array_distinct(transform({slots}, c -> {value})))"

    def decides(kinds: tuple[int, ...], side: str) -> str:
        """Whether, in slots of these `kinds`, each value of `side` faces only one other value."""
        return f"{variety(kinds, side)} = {variety(kinds, '(c.expected, c.found)')}"

    consistent = f"{decides((NUMBER, NAME, UNIT), 'c.expected')} AND {decides((NAME, UNIT), 'c.found')}"
    run = "IF(c.expected != c.found, 0, IF(c.place = so_far.place + 1, so_far.run + 1, 1))"
    longest_run = (
        "aggregate(p.cells, struct(-1 AS place, 0 AS run, 0 AS longest), (so_far, c) -> "
        f"struct(c.place, {run} AS run, greatest(so_far.longest, {run}) AS longest)).longest"
    )
    leak = (
        "struct(p.item_id, p.cells[0].place AS start, size(p.cells) AS tokens, "
        "size(filter(p.cells, c -> c.expected != c.found)) AS changed)"
    )
    is_leak = f"({consistent}) OR {longest_run} >= p.needed"
    leaks = f"transform(filter(transform(passages, p -> {filled}), p -> {is_leak}), p -> {leak})"
    return suspects.select(
        "doc_id", "row_key", *named_exprs(leaks=f"sort_array({leaks})")
    )
