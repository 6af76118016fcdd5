"""Name normalization, tokenization and character trigram extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.scripts import LETTERS


def normalize_nfkd(text: Column) -> Column:
    """Apply Unicode NFKD normalization using the ICU library bundled with Spark."""
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    return F.when(F.octet_length(text) > F.length(text), decomposed).otherwise(text)


def clean_name(name: Column | str) -> Column:
    """Lowercase the name and remove all characters except a-z, 0-9 and spaces."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9 ]+", "")


def words(name: Column | str, min_length: int = 1) -> Column:
    """Extract words of at least ``min_length`` characters from the cleaned name."""
    return F.regexp_extract_all(clean_name(name), F.lit(f"[^ ]{{{min_length},}}"), 0)


def normalize_name(name: Column | str) -> Column:
    """Apply :func:`clean_name`, then trim and collapse spaces."""
    return F.array_join(words(name), " ")


def token_sort_key(name: Column | str) -> Column:
    """Sort and join the words of 3+ characters. Names with equal keys have the same trigrams."""
    return F.array_join(F.sort_array(words(name, min_length=3)), " ")


def grams(text: Column | str) -> Column:
    """Extract all overlapping code point trigrams that contain no space, including duplicates."""
    return F.regexp_extract_all(text, F.lit("(?=([^ ]{3}))[^ ]"), 1)


def has_ngrams(name: Column | str) -> Column:
    """Check whether the cleaned name has at least one trigram, which matching requires."""
    return clean_name(name).rlike("[^ ]{3}")


def unicode_ngrams(name: Column | str) -> Column:
    """Extract distinct trigrams from the name's letters, marks and numbers, in any script."""
    normalized = F.regexp_replace(F.lower(name), rf"[^{LETTERS}\pM\pN]+", "")
    return F.array_distinct(grams(normalized))


def longest_word(
    name: Column | str, stop_words: tuple[str, ...] = ("publishing",)
) -> Column:
    """Return the longest non-stop word of 3+ characters, or ''. Ties are broken alphabetically."""
    candidates = F.filter(
        words(name, min_length=3), lambda word: ~word.isin(*stop_words)
    )
    sort_keys = F.transform(
        candidates, lambda word: F.struct(-F.length(word), word.alias("word"))
    )
    return F.coalesce(F.array_min(sort_keys)["word"], F.lit(""))
