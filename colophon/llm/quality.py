"""Clean documents line by line, then reject those that lose too much. Built-in functions only.

The rules follow the web-corpus filters of Raffel et al. (2020) and Penedo et al. (2023). Everything
is computed within a row, so no job here shuffles.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.llm.columns import WHITE_SPACE, covered_length, let, total, extract_words
from colophon.llm.documents import apply_document_updates

SYMBOL_PATTERN = r"[#*$%&|<>]"
RULES = ("navigation", "boilerplate", "punctuation")

# Phrases of legal notices and of site furniture.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)

# Captions of links and buttons, which count only as a whole line.
LINK_CAPTIONS = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "skip to content",
)

_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'”’»)\]]*"""
_MENU_SEPARATOR_PATTERN = r"\s[|›»•·>]\s"
_NOISE_PATTERN = r"[#*$%&|<>~^=_]|[!?](?=[!?])|(?<=[!?])[!?]"


@dataclass(frozen=True)
class QualityRules:
    """Limits for lines and for whole documents.

    A line fails by the first of these rules that applies:

    - *navigation*: it is a link caption, or separators cut it into three or more items of at most
      ``menu_item_chars`` characters on average.
    - *boilerplate*: it has at most ``notice_chars`` characters and one of the phrases.
    - *punctuation*: over ``max_noise`` of it are symbols and runs of ``!`` or ``?``, or over
      ``max_unfinished`` of it comes after its last sentence mark.

    A document fails if such lines hold over ``max_loss`` of its characters. It fails in any case if
    it has under ``min_words`` words, or if over ``max_repeat_percent`` of them lie in windows of
    ``repeat_words`` words that it has twice.
    """

    link_captions: tuple[str, ...] = LINK_CAPTIONS
    menu_item_chars: int = 25
    boilerplate: tuple[str, ...] = BOILERPLATE
    notice_chars: int = 200
    max_noise: float = 0.1
    max_unfinished: float = 0.9
    max_loss: float = 0.5
    min_words: int = 20
    repeat_words: int = 8
    max_repeat_percent: int = 30


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return (
        "(?:"
        + ("|".join(re.escape(phrase.lower()) for phrase in phrases) or "(?!)")
        + ")"
    )


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """The name of the rule that a trimmed line fails, or null. Empty lines pass."""
    length = F.length(line)
    items = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)) + 1
    is_menu = (items >= 3) & (length <= items * rules.menu_item_chars)
    is_short = length <= rules.notice_chars
    is_caption = is_short & F.lower(line).rlike(
        rf"\A{_build_phrase_pattern(rules.link_captions)}[ .!…:»›>]*\z"
    )
    is_notice = is_short & F.lower(line).rlike(_build_phrase_pattern(rules.boilerplate))
    is_noisy = F.regexp_count(line, F.lit(_NOISE_PATTERN)) > rules.max_noise * length
    finished = F.length(F.regexp_extract(line, rf"(?s)\A.*{_SENTENCE_END_PATTERN}", 0))
    is_unfinished = length - finished > rules.max_unfinished * length
    return (
        F.when(is_menu | is_caption, "navigation")
        .when(is_notice, "boilerplate")
        .when(is_noisy | is_unfinished, "punctuation")
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """How many words lie in a window that occurs more than once."""
    starts = F.sequence(F.lit(0), F.size(words) - width)

    def window(start: Column) -> Column:
        return F.slice(words, start + 1, width)

    def spans_of_twins(ordered: Column) -> Column:
        def has_twin(each: Column, rank: Column) -> Column:
            before = F.get(ordered, rank - 1)
            after = F.get(ordered, rank + 1)
            return (each["words"] == before["words"]) | (
                each["words"] == after["words"]
            )

        return F.filter(ordered, has_twin)

    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.array_join(window(start), " ").alias("words"),
            start.alias("start"),
            (start + width).alias("end"),
        ),
    )
    twins = let(F.sort_array(windows), spans_of_twins)
    # Hashes prove cheaply that most texts have no repeat; the others are compared word for word.
    hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(window(start)))
    )
    return (
        F.when(F.size(words) <= width, 0)
        .when(F.size(hashes) == F.size(words) - width + 1, 0)
        .otherwise(let(twins, lambda spans: covered_length(spans, F.size(words))))
    )


def _compute_word_stats(text: Column, rules: QualityRules) -> Column:
    return let(
        extract_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count_repeated_words(words, rules.repeat_words).alias("n_repeat_words"),
        ),
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def judge(line: Column) -> Column:
        return let(
            F.btrim(line, F.lit(WHITE_SPACE)),
            lambda trimmed: F.struct(
                line.alias("text"),
                F.length(trimmed).alias("chars"),
                first_failed_rule(trimmed, rules).alias("rule"),
            ),
        )

    return F.transform(F.split(text, "\n"), judge)


def _count_failed_lines(rule: str) -> Column:
    return F.size(F.filter("lines", lambda line: line["rule"] == rule)).cast("long")


def _compute_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Each row as the struct ``doc``, beside its figures, verdicts and ``clean_text``."""
    text = F.coalesce("doc.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"))
    # Generators keep later filters from being rewritten into copies of these expressions.
    rows = rows.select("doc", F.inline(F.array(_compute_word_stats(text, rules))))
    rows = rows.withColumn("lines", F.explode(F.array(_evaluate_lines(text, rules))))

    worded = F.filter("lines", lambda line: line["chars"] > 0)["text"]
    passed = F.filter("lines", lambda line: F.isnull(line["rule"]))
    lost = 1 - F.try_divide(total(passed["chars"]), total(F.col("lines.chars")))
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return rows.withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": (F.size(worded) - F.size(F.array_distinct(worded))).cast(
                "long"
            ),
            "base_failed": (F.col("n_words") < rules.min_words) | repetitive,
            **{f"n_{rule}_lines": _count_failed_lines(rule) for rule in RULES},
            "lost_share": F.zeroifnull(lost),
            "clean_text": F.array_join(passed["text"], "\n"),
        }
    ).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.max_loss)
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Figures and verdicts for each row of ``(doc_id, text)``.

    Of the text as given: ``n_words``, their code points ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words``. ``base_failed`` says that it
    is too short or repetitive, and ``kept`` that it passes altogether. Then come the number of
    lines that fail each rule, their ``lost_share`` of the characters, and the ``clean_text``.

    A null text counts as empty, which is too short. Rows are judged one by one, so repeated rows
    and null ids each get their answer. Other columns are ignored.
    """
    return _compute_quality_metrics(docs.select("doc_id", "text"), rules).select(
        "doc.doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept"),
        *(f"n_{rule}_lines" for rule in RULES),
        *("lost_share", "clean_text"),
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows that :func:`assess_quality` keeps, with all columns and without the failed lines."""
    return apply_document_updates(
        _compute_quality_metrics(docs, rules).filter("kept"),
        {"text": F.col("clean_text")},
    )
