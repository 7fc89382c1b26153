"""Heuristic quality rules based on Rae et al. (2021), as one projection of built-in functions.

Each rule sets thresholds on one text metric. The rules are compiled into a single expression, so
all documents are evaluated in one scan without a shuffle or a UDF.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.llm.documents import evaluate_once, text_or_empty, with_struct_fields

REPEAT_WINDOW = 8

# The most frequent function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it was for on with as be by this are from have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par au sur pas avec",
    "es": "de la que el en y los del se las por un para con no una su al es lo",
}

_WHITE_SPACE = r"\x20\x09-\x0D"
_WORD = f"[^{_WHITE_SPACE}]+"
_SYMBOL = "[#*$%&|<>]"
_BULLET_LINE = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE = r"(\.\.\.|…)\s*$"


class QualityRule(NamedTuple):
    """A threshold rule that fails if ``measure`` is below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


# Each metric maps to its (numerator, denominator) counts. Plain counts have no denominator.
MEASURES: Mapping[str, tuple[str, str | None]] = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

DEFAULT_RULES = (
    QualityRule("words", least=20),
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("stop_word_share", least=0.04),
    QualityRule("capital_share", most=0.4),
    QualityRule("repeated_word_share", most=0.3),
    QualityRule("repeated_line_share", most=0.4),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = tuple(" ".join(STOP_WORDS.values()).split()),
) -> DataFrame:
    """Add the :func:`text_counts` columns, the ``failed_rules`` names and a ``kept`` flag.

    Thresholds are inclusive. A ratio with a zero denominator never fails, so a null or empty text
    fails only the word count rule. Each row is evaluated independently.
    """
    if unknown := [rule.measure for rule in rules if rule.measure not in MEASURES]:
        raise ValueError(f"Unknown measures {unknown}; choose from {list(MEASURES)}.")

    def evaluate_rules(counts: Column) -> Column:
        names = [F.when(_fails_rule(rule, counts), rule.measure) for rule in rules]
        failed = F.array_compact(F.array(*names).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return with_struct_fields(
        docs, evaluate_once(text_counts(text_or_empty(), stop_words), evaluate_rules)
    )


def text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    """Return a struct of counts. Words are split on ASCII whitespace and lines on line feeds.

    Blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by any 8-word window that is repeated in the text.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        stop_word_forms = sorted(
            {form for word in stop_words for form in (word, word.capitalize())}
        )
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": evaluate_once(_window_hashes(words), _n_words_in_repeats),
            "n_stop_words": _count_matching(
                words, lambda word: word.isin(stop_word_forms)
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(_BULLET_LINE)
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(_ELLIPSIS_LINE)
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    tokenized = F.struct(
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]")
        ).alias("lines"),
    )
    return evaluate_once(
        tokenized, lambda doc: build_counts(doc["text"], doc["words"], doc["lines"])
    )


def _fails_rule(rule: QualityRule, counts: Column) -> Column:
    numerator, denominator = MEASURES[rule.measure]
    value = F.try_divide(
        counts[numerator], counts[denominator] if denominator else F.lit(1)
    )
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def _count_matching(elements: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(elements, predicate))


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window, built by hashing its two halves together."""

    def double_width(hashes: Column, width: int) -> Column:
        n_windows = F.greatest(F.size(hashes) - width, F.lit(0))
        halves = F.slice(hashes, 1, n_windows), F.slice(hashes, width + 1, n_windows)
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        hashes = evaluate_once(hashes, lambda halves: double_width(halves, width))
        width *= 2
    return hashes


def _n_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by duplicate windows, which are found by sorting on their hashes."""

    def find_duplicate_starts(windows: Column) -> Column:
        def has_adjacent_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                *(F.get(windows, index + offset)["hash"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(windows, has_adjacent_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The last window has no successor, and least() ignores the resulting null.
        word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            word_counts, F.lit(0), lambda total, n_words: total + n_words
        )

    windows = F.transform(
        hashes, lambda value, index: F.struct(value.alias("hash"), index.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
    starts = evaluate_once(F.sort_array(windows), find_duplicate_starts)
    return F.when(has_duplicates, evaluate_once(starts, count_covered_words)).otherwise(
        0
    )
