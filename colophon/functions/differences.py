"""Classify token-level differences between two names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.text import words

STOP_WORDS = ("the", "of", "and", "for", "de")


def remove_stop_words(tokens: Column) -> Column:
    """Remove stop words from a token array, preserving order."""
    return F.filter(tokens, lambda token: ~token.isin(*STOP_WORDS))


def remove_parentheticals(name: Column | str) -> Column:
    """Remove the innermost ``(...)`` groups, which usually contain acronyms."""
    return F.regexp_replace(name, r"\([^()]*\)", "")


def is_prefix_match(one: Column, other: Column) -> Column:
    """Check whether either token is a prefix of the other."""
    return one.startswith(other) | other.startswith(one)


def tokenize_name(name: Column | str) -> Column:
    """Tokenize a name into a struct of ``all`` tokens and those ``outside`` parentheses."""
    return F.struct(
        words(name).alias("all"), words(remove_parentheticals(name)).alias("outside")
    )


def classify_difference(one: Column, other: Column) -> Column:
    """Classify the difference between two :func:`tokenize_name` results.

    Returns the first category that applies, from least to most significant: 'punctuation',
    'word_order', 'stop_words', 'abbreviation' or 'other'.
    """
    left, right = one["all"], other["all"]
    left_no_parens = one["outside"]
    right_no_parens = other["outside"]
    is_abbreviation = (
        (F.size(left_no_parens) == F.size(right_no_parens))
        & (F.size(left_no_parens) > 0)
        & F.array_min(F.zip_with(left_no_parens, right_no_parens, is_prefix_match))
    )
    return (
        F.when((F.size(left) == 0) | (F.size(right) == 0), "other")
        .when(F.array_join(left, "") == F.array_join(right, ""), "punctuation")
        .when(F.sort_array(left) == F.sort_array(right), "word_order")
        .when(remove_stop_words(left) == remove_stop_words(right), "stop_words")
        .when(is_abbreviation, "abbreviation")
        .otherwise("other")
    )
