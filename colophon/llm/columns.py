"""Column expressions for words and text spans."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
# In Java regexes, \S excludes exactly the characters in WHITE_SPACE.
WORD_PATTERN = r"\S+"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for each element of any array that ``func`` iterates over.
    """
    return F.transform(F.array(value), func)[0]


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def uncovered_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in ``[0, length)`` not covered by any ``(start, end)`` span, in order.

    Each gap is a struct of ``start`` and ``length``. Spans may overlap and need not be sorted: a
    position is uncovered if and only if as many spans have ended before it as have started.
    """
    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    gap_ends = F.concat(F.sort_array(spans["start"]), F.array(length))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    return F.filter(gaps, lambda gap: gap["length"] > 0)


def covered_length(spans: Column, length: Column) -> Column:
    """Count the positions in ``[0, length)`` covered by at least one span."""
    return length - total(uncovered_spans(spans, length)["length"])
