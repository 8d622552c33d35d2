"""Convert threads with quoted replies into conversations in reply order, with the quotes removed.

The hashes of each quoted passage are joined to the first message in the same conversation that contains them as
unquoted text. A message's parent is the source of its least nested quote, falling back to the previous message.
The reply tree is then traversed depth first. No step collects a whole conversation, so its length is unbounded.
These steps use only hashes and message numbers: the texts are materialized and shuffled once, in the final join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    collect_list,
    concat,
    count,
    expr,
    inline,
    lit,
    make_valid_utf8,
    replace,
    sort_array,
    struct,
    xxhash64,
)

from tollbook.llm import quotes, reply_order
from tollbook.llm.documents import text_or_empty
from tollbook.llm.steps import stored
from tollbook.operators.running import with_running_aggregates
from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch

# ChatML message delimiters.
OPENING, CLOSING = "<|im_start|>", "<|im_end|>"
UNKNOWN_ROLE = "unknown"

_MESSAGE_KEY = ["thread", "number"]
_BLOCK_MESSAGES = 2**14


def link_replies(messages: DataFrame) -> DataFrame:
    """Assign each message (conv_id, turn, role, text) a ``position`` in reply order and strip its quotes.

    The result also has ``depth`` in the reply tree, ``number`` in turn order, ``reply_to`` (the parent's number),
    ``n_quotes``, ``links`` (passage, level, source number) for quotes whose source was found, and the
    ``formatted`` message. Numbers and positions are zero-based.

    Duplicate rows count as one message. Rows with a null conv_id form one conversation, null turns sort last, ties
    on turn are broken by role and a 64-bit hash of the text, and null text is treated as empty. Long texts are
    never truncated. A quote that matches two sources equally well links to the later one. Other columns are
    ignored, and empty input produces an empty result.
    """
    return _link_messages(messages).withColumn("formatted", _format_message())


def build_transcripts(
    linked_messages: DataFrame, messages_per_part: int = 256
) -> DataFrame:
    """Render each conversation as text, split into numbered ``part``s. Quote-only messages are skipped."""
    sorted_messages = sort_array(collect_list(struct("position", "formatted")))
    return (
        linked_messages.filter("text <> ''")
        .groupBy("conv_id", expr(f"position DIV {messages_per_part}").alias("part"))
        .agg(
            count("*").alias("n_messages"),
            array_join(sorted_messages["formatted"], "").alias("text"),
        )
    )


@stored
def _link_messages(messages: DataFrame) -> DataFrame:
    parsed = scratch.materialize(_parse_messages(messages))
    numbered = scratch.materialize(_deduplicate_and_number(parsed))
    links = _link_quotes(
        scratch.materialize(numbered.join(parsed.select("row_id", "units"), "row_id"))
    )
    negated_source = expr(
        "array_min(transform(links, link -> struct(link.level, -link.source AS lateness))).lateness"
    )
    replies = scratch.materialize(
        numbered.join(links, _MESSAGE_KEY, "left")
        .withColumn(
            "reply_to", coalesce(-negated_source, expr("nullif(number - 1, -1)"))
        )
        .withColumn("links", coalesce("links", array()))
    )
    with_positions = replies.join(
        reply_order.compute_depth_first_order(
            replies.select(*_MESSAGE_KEY, "reply_to"), _BLOCK_MESSAGES
        ),
        _MESSAGE_KEY,
    )
    return (
        parsed.drop("thread")
        .join(with_positions.hint("merge"), "row_id")
        .select(
            "conv_id",
            "position",
            "depth",
            "number",
            "reply_to",
            "turn",
            "role",
            "text",
            "n_quotes",
            "links",
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message and assign a ``row_id``, which is stable only after the result is materialized."""
    text = make_valid_utf8(text_or_empty())
    return messages.select(
        "conv_id",
        "turn",
        "role",
        xxhash64(text).alias("tie"),
        arrow_udf(quotes.parse_all, quotes.PARSED_SCHEMA)(text).alias("parsed"),
    ).selectExpr(
        "monotonically_increasing_id() AS row_id",
        "coalesce(string(conv_id), '') AS thread",
        "conv_id",
        "turn",
        "role",
        "tie",
        "parsed.*",
    )


def _deduplicate_and_number(parsed: DataFrame) -> DataFrame:
    """Return one row per distinct message, with its sequence ``number`` and a representative ``row_id``."""
    deduped = parsed.groupBy("thread", "turn", "role", "tie").agg(
        F.min("row_id").alias("row_id")
    )
    numbered = with_running_aggregates(
        deduped,
        ["thread"],
        [asc_nulls_last("turn"), "role", "tie"],
        {"number": (F.sum, lit(1))},
    )
    return numbered.selectExpr("row_id", "thread", "number - 1 AS number")


def _link_quotes(messages: DataFrame) -> DataFrame:
    """Return ``links`` per message. A passage's source is the earlier message that originated most of its text."""
    units = messages.select(*_MESSAGE_KEY, inline("units"))
    hash_sources = units.groupBy("thread", "hash").agg(
        expr("min(number) FILTER (WHERE level = 0) AS source"),
        expr("bool_or(level > 0) AS is_quoted"),
    )
    return (
        LookupTable.computed(
            hash_sources.filter("is_quoted AND source IS NOT NULL").drop("is_quoted")
        )
        .join(
            units.filter("level > 0"), ["thread", "hash"], condition="source < number"
        )
        .groupBy(*_MESSAGE_KEY, "passage", "level", "source")
        .agg(F.sum("chars").alias("chars"))
        .groupBy(*_MESSAGE_KEY, "passage", "level")
        .agg(F.max(struct("chars", "source"))["source"].alias("source"))
        .groupBy(_MESSAGE_KEY)
        .agg(
            sort_array(collect_list(struct("passage", "level", "source"))).alias(
                "links"
            )
        )
    )


def _format_message() -> Column:
    """Format a message as ChatML, escaping embedded delimiters so that its content cannot inject a turn."""
    body = concat(coalesce("role", lit(UNKNOWN_ROLE)), lit("\n"), "text")
    return concat(
        lit(OPENING), replace(body, lit("<|im_"), lit("<| im_")), lit(CLOSING + "\n")
    )
