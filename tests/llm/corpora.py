"""Small test corpora. All texts are synthetic."""

import random

from tollbook.sources.local import create_local_df

# Names that collide with columns created by the operators.
CONFLICTING_COLUMN_NAMES = [
    "start",
    "text_hash",
    "spans",
    "row",
    "key",
    "words",
    "kept",
    "score",
    "fingerprint",
    "stratum",
    "n_tokens",
]


def prose(seed, num_words, vocabulary=400):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "sun", "te", "ba", "do"]
    return " ".join(
        "".join(syllables[word_id >> shift & 7] for shift in (0, 3, 6))
        for word_id in (rng.randrange(vocabulary) for _ in range(num_words))
    )


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicate rows and ids, periodic text and a very long text."""
    shared_passage = prose("shared", 70)
    duplicate_text = prose("twice", 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, f"{prose(5, 60)} {shared_passage}\n{prose(50, 30)}"),
        (6, f"{shared_passage}\t\t{prose(6, 90)}"),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, prose(8, 75)),
        (8, prose(80, 75)),
        (None, f"{prose(9, 55)} {shared_passage}"),
        (None, None),
        (10, "ha " * 400),
        (11, "é" * 700),
        (
            12,
            "Non breaking and\x1cother SPACES, 中文 😀 \x00 ÀB # | <b>\nsame\nsame\n \n \n",
        ),
        (-(2**63), prose(13, 60_000) + " " + shared_passage),
    ]


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from ``(doc_id, text)`` rows, with null metadata and extra pass-through columns."""
    extra_columns = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    padded_rows = [
        (doc_id, text, None, None, None, *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in rows
    ]
    schema = f"doc_id bigint, text string, lang string, source string, n_chars bigint, {extra_columns}"
    return create_local_df(spark, padded_rows, schema).repartition(num_partitions)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def generate_overlapping_texts(seed, num_docs=40, vocabulary=12):
    """Generate ``(doc_id, text)`` rows from random slices of a few shared passages, mixed with random words."""
    rng = random.Random(seed)
    passages = [prose(f"{seed} {i}", 60, vocabulary).split() for i in range(4)]
    rows = []
    for doc_id in rng.sample(range(1000), num_docs):
        words = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(40)
            words += rng.choice(passages)[start : start + rng.randrange(45)]
            words += prose(rng.random(), rng.randrange(3), vocabulary).split()
        rows.append((doc_id, " ".join(words)))
    return rows
