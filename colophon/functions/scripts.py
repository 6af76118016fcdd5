"""Detect the Unicode scripts used in a name."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive code point ranges: kana, Han ideographs, Hangul syllables and full-width forms.
CJK_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xAC00, 0xD7AF),
    (0xF900, 0xFAFF),
    (0xFF00, 0xFFEF),
    (0x20000, 0x2A6DF),
    (0x2A700, 0x2EBEF),
    (0x30000, 0x323AF),
)
# Inclusive code point ranges: Cyrillic with its supplement and extensions.
CYRILLIC_RANGES = (
    (0x0400, 0x052F),
    (0x1C80, 0x1C8F),
    (0x2DE0, 0x2DFF),
    (0xA640, 0xA69F),
)
# Character class fragment matching all letters, including Han ideographs unsupported by Java 17.
LETTERS = (
    r"\p{L}\x{9FFD}-\x{9FFF}\x{2A6DE}-\x{2A6DF}\x{2B735}-\x{2B739}\x{2EBF0}-\x{2EE5D}"
    r"\x{31350}-\x{323AF}"
)


def build_character_class(ranges: Iterable[tuple[int, int]]) -> str:
    """Build a regex character class matching any code point in ``ranges``."""
    return "[" + "".join(rf"\x{{{low:X}}}-\x{{{high:X}}}" for low, high in ranges) + "]"


def contains_script(text: Column | str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Check whether the text contains a code point in ``ranges``."""
    return F.rlike(text, F.lit(build_character_class(ranges)))


def is_cjk(text: Column | str) -> Column:
    """Check whether the text contains a Chinese, Japanese or Korean character."""
    return contains_script(text, CJK_RANGES)


def is_cyrillic(text: Column | str) -> Column:
    """Check whether the text contains a Cyrillic character."""
    return contains_script(text, CYRILLIC_RANGES)
