"""Round-trip digests of formatted conversations, for validation against their source or another copy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from rackledger.llm.chat_formatting import (
    TURNS_PER_PART,
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
    parse_turns,
    part_number,
)
from rackledger.operators.joins import split_by_bloom_filter
from rackledger.operators.rows import with_optimizer_barrier
from rackledger.scratch import materialize


def round_trip_digests(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the turns with :func:`format_conversations`, parse the output, and compute digests per ``conv_id``.

    Return ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text and newline), ``loss_chars`` and
    ``loss_sha256`` (over all unescaped text covered by the loss mask), and ``formatted_chars``.

    Partial SHA-256 digests can't be combined, so the parts of a long conversation are formatted and parsed separately,
    then collected into one row for hashing. Only those conversations are shuffled a second time.
    """
    parts_df = turns_df.groupBy("conv_id", part_number(part_turns)).count()
    sizes_df = parts_df.groupBy("conv_id").agg(
        F.sum(ceil(col("count") / part_turns)).alias("pieces")
    )
    long_df, short_df = split_by_bloom_filter(
        turns_df, materialize(sizes_df.filter("pieces > 1")), "conv_id"
    )
    long_df, short_df = (
        _parse_formatted_parts(format_conversations(df, template, part_turns), template)
        for df in (long_df, short_df)
    )
    grouped_df = long_df.groupBy("conv_id").agg(
        sort_array(collect_list("part")).alias("parts")
    )
    return _compute_digests(
        grouped_df.unionByName(short_df.selectExpr("conv_id", "array(part) AS parts"))
    )


def _parse_formatted_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    formatted = col("formatted")
    part = struct(
        isnull("part").alias("is_last"),
        "part",
        "piece",
        parse_turns(formatted, template).alias("turns"),
        array_join(
            extract_masked_texts(formatted, col("loss_spans"), template), ""
        ).alias("masked"),
        length(formatted).alias("chars"),
    )
    return with_optimizer_barrier(parts_df.select("conv_id", part.alias("part")))


def _compute_digests(conversations_df: DataFrame) -> DataFrame:
    turns = flatten("parts.turns")
    masked_text = array_join("parts.masked", "")
    transcript = array_join(
        transform(turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))),
        "",
    )
    return conversations_df.select(
        "conv_id",
        size(turns).cast("bigint").alias("n_turns"),
        sha2(transcript, 256).alias("turns_sha256"),
        length(masked_text).cast("bigint").alias("loss_chars"),
        sha2(masked_text, 256).alias("loss_sha256"),
        expr(
            "aggregate(parts.chars, 0L, (total, chars) -> total + chars) AS formatted_chars"
        ),
    )
