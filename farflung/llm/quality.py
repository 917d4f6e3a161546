"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.llm.frames import eval_once, expand_struct
from farflung.llm.tokens import WORD_PATTERN


class QualityRule(NamedTuple):
    """The closed range in which a measure must lie. None leaves that end open."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


DEFAULT_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("mean_word_length", at_least=3, at_most=12),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("exclamations_per_word", at_most=0.25),
    QualityRule("stop_word_ratio", at_least=0.02),
    QualityRule("repeat_word_ratio", at_most=0.5),
    QualityRule("dup_line_ratio", at_most=0.5),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.5),
)

# The commonest function words of English, French, German and Spanish, one language to a line.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by this are at from have not
    de la le et les des en un du une que pour est par qui dans avec sur pas au
    der die und den von zu das mit sich auf für ist im nicht dem ein eine als
    el y los se del las por con no su una para es al lo
    """.split())

_REPEAT_NGRAM_SIZE = 3
_WHITESPACE = " \t\n\v\f\r"


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add every count and ratio of each text, ``failed_rules`` (the measures out of range) and ``kept``.

    Words lie between ASCII white space, and lines between line feeds; only lines with a word count. A line is a
    duplicate if it equals an earlier one. A word is a repeat if it lies in a three-word window that occurs twice
    in its text. A stop word counts in lower case, capitalised or in capitals.

    A null or empty text has all counts and ratios 0, so a rule on length rejects it. A value on a threshold passes.
    Repeated rows get equal results, an empty table gives no rows, and the added columns replace any of their names.
    Rows are judged one by one, without a shuffle, in n log n time for a text of n words.
    """
    return expand_struct(docs, _build_assessment(F.col("text"), rules, stop_words))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that pass all rules, unchanged."""
    return docs.filter(_build_assessment(F.col("text"), rules, stop_words)["kept"])


def _build_assessment(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    marks = F.regexp_replace(text, "[^#*$%&|<>!]++", "")
    parts = F.struct(words.alias("words"), lines.alias("lines"), marks.alias("marks"))
    counts = eval_once(
        parts,
        lambda part: _compute_counts(
            part["words"], part["lines"], part["marks"], stop_words
        ),
    )
    return eval_once(
        counts, lambda count: _evaluate_rules(_compute_metrics(count), rules)
    )


def _compute_counts(
    words: Column, lines: Column, marks: Column, stop_words: Sequence[str]
) -> Column:
    """The counts of a text, given its words, its lines, and its symbols and exclamation marks as one string."""

    def trails_off(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(_WHITESPACE))
        return trimmed.endswith("...") | trimmed.endswith("…")

    # Listing the spellings spares a change of case for every word of the corpus.
    spellings = sorted(
        {
            spell(word)
            for word in stop_words
            for spell in (str.lower, str.capitalize, str.upper)
        }
    )
    n_symbols = F.octet_length(F.replace(marks, F.lit("!")))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": n_symbols,
        "n_exclamations": F.octet_length(marks) - n_symbols,
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, trails_off)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _compute_metrics(count: Column) -> dict[str, Column]:
    def ratio(part: str, whole: str) -> Column:
        return count[part] / F.greatest(count[whole], F.lit(1))

    shown = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_lines",
    )
    return {name: count[name] for name in shown} | {
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }


def _evaluate_rules(
    measures: dict[str, Column], rules: Sequence[QualityRule]
) -> Column:
    def name_if_broken(rule: QualityRule) -> Column:
        if rule.measure not in measures:
            raise ValueError(
                f"unknown measure {rule.measure!r}; choose from {', '.join(measures)}"
            )
        value = measures[rule.measure]
        return F.when(
            (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most)), rule.measure
        )

    failed = F.array_compact(F.array(*map(name_if_broken, rules)).cast("array<string>"))
    values = (value.alias(name) for name, value in measures.items())
    return F.struct(
        *values, failed.alias("failed_rules"), (F.size(failed) == 0).alias("kept")
    )


def _count_repeated_words(words: Column) -> Column:
    """The words inside windows that occur twice. Sorting by hash finds suspects, and their words decide."""

    def window(first: Column) -> list[Column]:
        return [
            words[first],
            *(words[first + step] for step in range(1, _REPEAT_NGRAM_SIZE)),
        ]

    def hash_and_place(first: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(first)), 32).bitwiseOR(first)

    def words_and_place(key: Column) -> Column:
        first = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(first)).alias("words"), first.alias("first")
        )

    keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_NGRAM_SIZE), hash_and_place
    )
    suspects = _filter_duplicates_by_prefix(keys, lambda key: F.shiftright(key, 32))
    repeated = _filter_duplicates_by_prefix(
        F.transform(suspects, words_and_place), lambda entry: entry["words"]
    )
    places = F.transform(
        repeated["first"],
        lambda first: F.sequence(first, first + (_REPEAT_NGRAM_SIZE - 1)),
    )
    return F.when(
        F.size(words) > _REPEAT_NGRAM_SIZE, F.size(F.array_distinct(F.flatten(places)))
    ).otherwise(0)


def _filter_duplicates_by_prefix(
    values: Column, leading_part: Callable[[Column], Column]
) -> Column:
    """The elements whose leading part, by which they sort, is also that of another element."""

    def twins(ordered: Column) -> Column:
        def like_the_previous(at: Column) -> Column:
            # ``get`` counts from 0 and ``element_at`` from 1.
            return leading_part(F.get(ordered, at)) == leading_part(
                F.element_at(ordered, at)
            )

        later = F.filter(F.sequence(F.lit(1), F.size(ordered) - 1), like_the_previous)
        places = eval_once(
            later,
            lambda found: F.array_union(found, F.transform(found, lambda at: at - 1)),
        )
        return F.when(
            F.size(ordered) > 1, F.transform(places, lambda at: ordered[at])
        ).otherwise(F.array())

    return eval_once(F.sort_array(values), twins)
