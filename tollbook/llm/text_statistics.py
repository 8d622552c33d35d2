"""Compute word, line and character statistics using built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tollbook.llm.documents import WORD_PATTERN, select_with_key, text_or_empty

# Regex character class counted by each column.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}]",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)


def compute_text_stats(docs: DataFrame, *columns: Column) -> DataFrame:
    """Return each row's key, ``columns`` and the ``COUNT_COLUMNS`` for its full text. Counts are 0 for null text.

    ``word_chars`` counts the code points in words. Lines without words are ignored, and ``n_dup_lines`` counts
    lines that duplicate an earlier one. ``n_repeat_words`` counts words covered by a trigram repeated in the text.
    """
    words = regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = transform(
        F.array(words),
        lambda words: _let(lines, lambda lines: _compute_counts(words, lines)),
    )
    return select_with_key(docs, *columns, inline_outer(counts))


def ratio_columns() -> dict[str, Column]:
    """Return expressions that normalize the counts by text length. Ratios are 0 when the text has no words."""
    ratios = {
        "word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "repeated_words": ("n_repeat_words", "n_words"),
        "repeated_lines": ("n_dup_lines", "n_lines"),
        "capitals": ("n_capitals", "word_chars"),
        "non_letters": ("n_non_letters", "word_chars"),
    }
    return {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in ratios.items()
    }


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise recompute it on each use, even per array element."""
    return transform(F.array(value), body)[0]


def _compute_counts(words: Column, lines: Column) -> Column:
    def build_counts_struct(characters: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(characters),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
        } | {
            name: regexp_count(characters, lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        }
        return struct(
            *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS)
        )

    return _let(concat_ws("", words), build_counts_struct)


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    # Integers sort much faster than strings, so prefilter the trigrams by hash before comparing their text.
    def pack_hash_and_start(last_word: Column, start: Column) -> Column:
        return (
            shiftleft(
                F.hash(words[start], words[start + 1], last_word).cast("bigint"), 32
            )
            + start
        )

    def resolve_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, 3)).alias("triple"),
            start.alias("start"),
        )

    packed_trigrams = transform(F.slice(words, 3, size(words)), pack_hash_and_start)
    candidates = transform(
        _find_duplicates(packed_trigrams, lambda packed: shiftright(packed, 32)),
        resolve_trigram,
    )
    duplicates = _find_duplicates(candidates, lambda candidate: candidate["triple"])
    word_positions = transform(
        duplicates,
        lambda trigram: F.array(*(trigram["start"] + offset for offset in range(3))),
    )
    return size(array_distinct(flatten(word_positions)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose ``key`` occurs more than once. Sorting the elements must order them by key."""

    def is_duplicate(array: Column, item: Column, i: Column) -> Column:
        return key(item).isin(key(get(array, i - 1)), key(get(array, i + 1)))

    return _let(
        sort_array(items),
        lambda array: F.filter(array, lambda item, i: is_duplicate(array, item, i)),
    )
