"""Format conversations with a chat template so that they are guaranteed to round-trip through the parser.

Text that contains the template's own markers could close its turn early and impersonate another role. Each turn is
therefore rendered unescaped, parsed back and compared with its source. On a mismatch, it is retried with its markers
escaped, and then with any pre-existing escape sequences escaped as well. Turns that round-trip are left unchanged.

The grammar is regular, so the parser needs only a few column expressions:

    conversation = turn*
    turn         = opener content closer | role_opener content text_opener content other_closer
    content      = any text without a control string, in which &#NN; stands for an escaped character
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rackledger.functions.arrays import let
from rackledger.llm.expressions import null_to_empty
from rackledger.operators.joins import join_summary
from rackledger.operators.ordered import with_row_number
from rackledger.operators.rows import with_expensive_column
from rackledger.scratch import materialize, materialize_with

TURNS_PER_PART = 256

_AS_IS, _CONTROLS_ESCAPED, _ALL_ESCAPED = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Opening and closing markers for each role's turns.

    For a role not in ``markers``, the role name is written between the first two markers of ``other``. ``reserved`` lists
    additional special tokens that must not occur in content. The loss mask covers only ``trained_role``.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    reserved: tuple[str, ...] = ("<s>",)
    trained_role: str = "assistant"

    def __post_init__(self):
        """Reject control strings that could overlap each other or an escape sequence, making the grammar ambiguous."""
        inner_chars = (
            "".join(control[1:] for control in self.controls) + "&#;0123456789"
        )
        has_prefix_conflict = any(
            a != b and b.startswith(a) for a in self.controls for b in self.controls
        )
        if (
            has_prefix_conflict
            or set(self.initials) & set(inner_chars)
            or len(set(self.openers)) < len(self.openers)
        ):
            raise ValueError(
                "openers must differ, and no control string may start inside another or inside an escape"
            )
        if self.trained_role not in self.markers:
            raise ValueError(f"there are no markers for {self.trained_role}")

    @property
    def openers(self) -> list[str]:
        return [opener for opener, _ in self.markers.values()] + [self.other[0]]

    @property
    def controls(self) -> list[str]:
        return sorted(
            {marker for pair in self.markers.values() for marker in pair}.union(
                self.other, self.reserved
            )
        )

    @property
    def initials(self) -> list[str]:
        return sorted({control[:1] for control in self.controls})


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conversations, ordered by turn.

    Returns one row per ``conv_id`` and ``part`` (a range of ``turns_per_part`` turn numbers), so that no task has to hold
    an arbitrarily long conversation. If duplicate turn numbers push a part over that many rows, it gets one row per
    ``piece``. Concatenating the texts in order gives the full conversation. Each row has ``formatted``, ``n_turns``,
    ``n_escaped`` and ``loss_spans``: the 0-based ``start`` and ``length``, in code points, of each trained text in
    ``formatted``.

    A null text or role is treated as empty. Ties on turn number are ordered by role and text, and duplicate rows are
    kept as separate turns. Null turn numbers form the null part, which comes last. Rows with a null ``conv_id`` form one
    conversation. Text is never truncated. Empty input returns no rows, and extra columns are ignored regardless of name.
    """
    source_df = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    source_df = _split_oversized_parts(
        source_df.select("*", part_number(turns_per_part)), turns_per_part
    )
    rendered_df = with_expensive_column(
        source_df,
        "rendered",
        _render_with_minimal_escaping(col("role"), col("text"), template),
    )
    # Sorting needs the original text. Carry the rendered copy only for escaped turns, to avoid shuffling the rest twice.
    escaped = when(col("rendered.level") != _AS_IS, col("rendered.written")).alias(
        "escaped"
    )
    parts_df = rendered_df.groupBy("conv_id", "part", "piece").agg(
        sort_array(collect_list(struct("turn", "role", "text", escaped))).alias("turns")
    )
    rendered_turns = transform(
        "turns",
        lambda turn: coalesce(turn.escaped, _render(turn.role, turn.text, template)),
    )
    return with_expensive_column(parts_df, "written", rendered_turns).select(
        "conv_id",
        "part",
        "piece",
        array_join("written", "").alias("formatted"),
        size("turns").cast("bigint").alias("n_turns"),
        size(array_compact("turns.escaped")).cast("bigint").alias("n_escaped"),
        _loss_spans(col("written"), template).alias("loss_spans"),
    )


def part_number(turns_per_part: int) -> Column:
    return expr(f"turn DIV {turns_per_part} AS part")


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array of ``role`` and unescaped ``text`` structs. Malformed turns become null."""
    content_pattern = f"((?:[^{re.escape(''.join(template.initials))}]++|(?!{_regex_alternation(template.controls)}).)*+)"

    def parse_turn(segment: Column) -> Column:
        def match_markers(markers: tuple[str, ...], role: str | None = None) -> Column:
            pattern = rf"(?s)\A{content_pattern.join(map(re.escape, markers))}\z"
            fields = [
                unescape(regexp_extract(segment, pattern, group), template)
                for group in range(1, len(markers))
            ]
            role_name = fields[0] if role is None else lit(role)
            return when(
                segment.rlike(pattern),
                struct(role_name.alias("role"), fields[-1].alias("text")),
            )

        known_role_matches = (
            when(segment.startswith(pair[0]), match_markers(pair, role))
            for role, pair in template.markers.items()
        )
        return coalesce(*known_role_matches, match_markers(template.other))

    segments = array_remove(
        split(formatted, f"(?={_regex_alternation(template.openers)})"), ""
    )
    return transform(segments, parse_turn).cast(
        "array<struct<role string, text string>>"
    )


def extract_masked_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each loss mask span."""
    return transform(
        loss_spans,
        lambda span: unescape(
            formatted.substr(span["start"] + 1, span["length"]), template
        ),
    )


def unescape(content: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Decode escape sequences. Ampersands are decoded last to avoid double unescaping."""
    characters = [*template.initials, "&"]
    return reduce(
        lambda text, char: replace(text, lit(_numeric_char_reference(char)), lit(char)),
        characters,
        content,
    )


def _split_oversized_parts(turns: DataFrame, max_rows: int) -> DataFrame:
    """Add a ``piece`` column that splits parts with more than ``max_rows`` rows. Only those parts are ranked."""
    part_keys = ["conv_id", "part"]
    oversized_parts_df = (
        turns.groupBy(*part_keys).count().filter(col("count") > max_rows).drop("count")
    )
    oversized_parts_df, num_oversized = materialize_with(oversized_parts_df, count("*"))
    if not num_oversized:
        return turns.withColumn("piece", lit(0).cast("bigint"))
    regular_df, oversized_df = (
        join_summary(turns, oversized_parts_df, part_keys, how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    # Give duplicate rows unique IDs so that they can also be distributed across tasks.
    with_ids_df = materialize(
        oversized_df.withColumn("copy", monotonically_increasing_id())
    )
    ranked_df = with_row_number(
        with_ids_df, part_keys, ["turn", "role", "text", "copy"], "rank"
    )
    return regular_df.selectExpr("*", "0L AS piece").union(
        ranked_df.selectExpr(*turns.columns, f"(rank - 1) DIV {max_rows}")
    )


def _render_with_minimal_escaping(
    role: Column, text: Column, template: ChatTemplate
) -> Column:
    """Return the lowest escaping ``level`` at which the turn round-trips, with the rendered text as ``written``."""
    expected = array(struct(role.alias("role"), text.alias("text")))

    def try_level(acc: Column, level: Column) -> Column:
        def validate_round_trip(rendered: Column) -> Column:
            round_trips = parse_turns(rendered, template) == expected
            return when(
                round_trips, struct(level.alias("level"), rendered.alias("written"))
            )

        rendered = _render(
            _escape(role, level, template), _escape(text, level, template), template
        )
        return coalesce(acc, let(rendered, validate_round_trip))

    levels = sequence(lit(_AS_IS), lit(_ALL_ESCAPED))
    result = aggregate(
        levels, lit(None).cast("struct<level int, written string>"), try_level
    )
    return coalesce(
        result, raise_error("a turn can't be written unambiguously with this template")
    )


def _render(role: Column, text: Column, template: ChatTemplate) -> Column:
    role_opener, text_opener, other_closer = map(lit, template.other)
    openers = (
        when(role == name, opener) for name, (opener, _) in template.markers.items()
    )
    closers = (
        when(role == name, closer) for name, (_, closer) in template.markers.items()
    )
    other_opener = concat(role_opener, role, text_opener)
    return concat(
        coalesce(*openers, other_opener), text, coalesce(*closers, other_closer)
    )


def _escape(content: Column, level: Column, template: ChatTemplate) -> Column:
    reference_pattern = _regex_alternation(
        [_numeric_char_reference(character) for character in [*template.initials, "&"]]
    )
    references_escaped = when(
        level == _ALL_ESCAPED,
        regexp_replace(
            content, f"(?={reference_pattern})&", _numeric_char_reference("&")
        ),
    )
    escaped = references_escaped.otherwise(content)
    for control in template.controls:
        escaped = replace(
            escaped,
            lit(control),
            lit(_numeric_char_reference(control[0]) + control[1:]),
        )
    return when(level == _AS_IS, content).otherwise(escaped)


def _loss_spans(rendered_turns: Column, template: ChatTemplate) -> Column:
    opener, closer = template.markers[template.trained_role]

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + len(opener)
        length = F.length(turn) - len(opener) - len(closer)
        with_span = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(turn.startswith(opener), with_span).otherwise(acc["spans"])
        return struct((acc["end"] + F.length(turn)).alias("end"), spans.alias("spans"))

    initial_state = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start int, length int>>").alias("spans"),
    )
    return aggregate(rendered_turns, initial_state, accumulate_spans)["spans"]


def _numeric_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))
