"""Parsing messages to separate original text from quoted text."""

import re
import unicodedata
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

_UNIT_TYPE = pa.struct(
    {
        "passage": pa.int32(),
        "level": pa.int32(),
        "hash": pa.int64(),
        "chars": pa.int32(),
    }
)
_PARSED_TYPE = pa.struct(
    {"text": pa.string(), "n_quotes": pa.int32(), "units": pa.list_(_UNIT_TYPE)}
)
PARSED_SCHEMA = from_arrow_type(_PARSED_TYPE)

_QUOTE_MARKERS = re.compile(r"(?:[ \t]{0,3}>)*")
_ATTRIBUTION = re.compile(r".{1,200} (?:wrote|writes|said):\s*")
_SENTENCE_END = re.compile(r" (?<=[.!?] )")
_CODE_FENCE = "```"


class ParsedMessage(NamedTuple):
    """The text without quotes, the number of quoted passages, and the hashed units of all passages."""

    text: str
    n_quotes: int
    units: list[tuple[int, int, int, int]]


def parse_message(text: str | None) -> ParsedMessage:
    """Split a message into passages: consecutive lines with the same ">" quote level, where 0 is unquoted.

    An attribution line such as "Kim wrote:" right before a deeper passage is dropped. Quote markers in fenced
    code are ignored. Each passage is hashed whole, by line and by sentence, to match partial or rewrapped quotes.
    """
    passages = [
        (level, [line for _, line in lines])
        for level, lines in groupby(_parse_quote_levels(text or ""), itemgetter(0))
    ]
    unquoted_lines, units, num_quotes = [], [], 0
    for index, (level, lines) in enumerate(passages):
        if index + 1 < len(passages) and passages[index + 1][0] > level:
            *leading_lines, last_line = "\n".join(lines).rstrip().split("\n")
            lines = leading_lines if _ATTRIBUTION.fullmatch(last_line) else lines
        if level == 0:
            unquoted_lines += lines
        normalised_lines = [line for line in map(_normalise_line, lines) if line]
        if passage_text := " ".join(normalised_lines):
            num_quotes += level > 0
            distinct_units = dict.fromkeys(
                [passage_text, *normalised_lines, *_SENTENCE_END.split(passage_text)]
            )
            units += [
                (index, level, xxh3_64_intdigest(unit.encode()) - 2**63, len(unit))
                for unit in distinct_units
            ]
    has_no_quotes = all(level == 0 for level, _ in passages)
    return ParsedMessage(
        (
            "\n".join(unquoted_lines)
            if has_no_quotes
            else "\n".join(unquoted_lines).strip("\r\n")
        ),
        num_quotes,
        units,
    )


def parse_all(texts: pa.Array) -> pa.Array:
    return pa.array([parse_message(text) for text in texts.to_pylist()], _PARSED_TYPE)


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    lines, in_code_block = [], False
    for line in text.split("\n"):
        markers = "" if in_code_block else _QUOTE_MARKERS.match(line)[0]
        in_code_block ^= (
            line.lstrip().startswith(_CODE_FENCE) and line.count(_CODE_FENCE) == 1
        )
        lines.append((markers.count(">"), line[len(markers) :]))
    return lines


def _normalise_line(line: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", line).casefold().split())
