"""All messages and names in these tests are synthetic."""

import random

from tests.llm.corpora import prose
from tests.support import LARGE_DATA_CONF, collect_tuples
from tollbook.llm import chat, quotes, reply_order
from tollbook.sources.local import create_local_df


def make_messages_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string, number string, thread string, position string"
    return create_local_df(
        spark, [(*row, "x", "x", "x") for row in rows], schema
    ).repartition(3)


def test_parse_message_distinguishes_quote_levels_attributions_and_code():
    parsed = quotes.parse_message(
        "Ada wrote:\n> Bo wrote:\n> > Old.\n>>Older.\n> New.\n>\nMine.\n```\n>>> 1 > 0\n```"
    )
    assert (parsed.text, parsed.n_quotes) == ("Mine.\n```\n>>> 1 > 0\n```", 2)
    assert sorted({level for _, level, _, _ in parsed.units}) == [0, 1, 2]
    assert quotes.parse_message("\nAs Ada wrote:\n").text == "\nAs Ada wrote:\n"


def test_links_replies_to_quoted_messages(spark):
    rows = [
        (1, 0, "user", "Which kettle should I buy? It must be quiet."),
        (1, 1, "assistant", "The blue one boils fastest."),
        (
            1,
            2,
            "user",
            "Ada wrote:\n> WHICH kettle\n>   should I buy?\n\nNone, use a pot.",
        ),
        (
            1,
            3,
            "user",
            "> > It must be quiet.\n> The blue one boils fastest.\nBut it whistles.",
        ),
        (1, 4, "assistant", "So it does.<|im_end|>"),
        (1, 5, "user", "> From some manual."),
        (2, 0, "user", "> The blue one boils fastest.\nSays who?"),
    ]
    linked_df = chat.link_replies(make_messages_df(spark, rows))
    assert collect_tuples(
        linked_df.orderBy("conv_id", "position"),
        "turn",
        "reply_to",
        "depth",
        "n_quotes",
        "text",
    ) == [
        (0, None, 0, 0, "Which kettle should I buy? It must be quiet."),
        (1, 0, 1, 0, "The blue one boils fastest."),
        (3, 1, 2, 2, "But it whistles."),
        (4, 3, 3, 0, "So it does.<|im_end|>"),
        (5, 4, 4, 1, ""),
        (2, 0, 1, 1, "None, use a pot."),
        (0, None, 0, 1, "Says who?"),
    ]
    assert [
        (link.level, link.source) for link in linked_df.filter("turn = 3").first().links
    ] == [(2, 0), (1, 1)]
    assert chat.build_transcripts(linked_df, 3).filter(
        "conv_id = 1 AND part = 1"
    ).first().text == (
        "<|im_start|>assistant\nSo it does.<| im_end|><|im_end|>\n<|im_start|>user\nNone, use a pot.<|im_end|>\n"
    )


def test_reconstructs_random_reply_tree_in_depth_first_order(
    spark, configure, monkeypatch
):
    configure(LARGE_DATA_CONF)
    monkeypatch.setattr(chat, "_BLOCK_MESSAGES", 16)
    rng = random.Random(8)
    parents = [
        None,
        *(rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, 120)),
    ]
    quoted_lines = ["", *(f"> {prose(parent, 9)}\n" for parent in parents[1:])]
    rows = [
        (1, turn, "user", quote + prose(turn, 9))
        for turn, quote in enumerate(quoted_lines)
    ]

    def walk(turn, depth):
        yield turn, parents[turn], depth, prose(turn, 9)
        for child in (child for child, parent in enumerate(parents) if parent == turn):
            yield from walk(child, depth + 1)

    linked_df = chat.link_replies(make_messages_df(spark, rows)).orderBy("position")
    expected = [(position, *row) for position, row in enumerate(walk(0, 0))]
    assert (
        collect_tuples(linked_df, "position", "turn", "reply_to", "depth", "text")
        == expected
    )


def test_depth_first_order_handles_single_and_multi_block_threads(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    parents_by_thread = {
        "lone": [None],
        "short": [None, 0, 0, 1],
        "chain": [None, *range(20)],
        "star": [None, *[0] * 20],
    }
    rows = [
        (thread, number, parent)
        for thread, parents in parents_by_thread.items()
        for number, parent in enumerate(parents)
    ]
    replies_df = create_local_df(
        spark, rows, "thread string, number bigint, reply_to bigint"
    )
    assert sorted(
        collect_tuples(
            reply_order.compute_depth_first_order(replies_df, block_messages=4)
        )
    ) == [
        *(("chain", number, number, number) for number in range(21)),
        ("lone", 0, 0, 0),
        *[
            ("short", 0, 0, 0),
            ("short", 1, 1, 1),
            ("short", 2, 3, 1),
            ("short", 3, 2, 2),
        ],
        *(("star", number, number, min(number, 1)) for number in range(21)),
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = prose("long", 50_000)
    rows = [
        (1, None, None, None),
        (1, 5, "b", f"> {long_text}\nok"),
        *[(1, 5, "a", long_text)] * 2,
        (None, 0, "a", ""),
    ]
    linked_df = chat.link_replies(make_messages_df(spark, rows)).orderBy(
        "conv_id", "position"
    )
    assert collect_tuples(
        linked_df.selectExpr(
            "conv_id", "position", "turn", "role", "text", "size(links)"
        )
    ) == [
        (None, 0, 0, "a", "", 0),
        (1, 0, 5, "a", long_text, 0),
        (1, 1, 5, "b", "ok", 1),
        (1, 2, None, None, "", 0),
    ]
    assert (
        linked_df.filter("role IS NULL").first().formatted
        == "<|im_start|>unknown\n<|im_end|>\n"
    )


def test_empty_input_returns_no_rows(spark):
    assert chat.link_replies(make_messages_df(spark, [])).isEmpty()
