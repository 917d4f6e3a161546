"""Word tokenization.

Text is split into lines on CRLF, CR and LF, and each line is split on every space. Trailing empty tokens in a line are
dropped and all others are kept, so an empty line has one empty token and a line of only spaces has none. Case,
punctuation and other whitespace are preserved.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def lines(text: Column | str) -> Column:
    """Split text into lines, without line terminators."""
    # Two literal replacements and a single-character split avoid compiling a regex for every row.
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.split(normalized, "\n")


def has_words(line: Column) -> Column:
    """Return false only for a line consisting of one or more spaces."""
    return (line == "") | (F.rtrim(line) != "")


def normalize_spaces(text: Column | str) -> Column:
    """Join the tokens of a text in order with single spaces, or return null if there are none."""
    # The leading space distinguishes a single empty token from no tokens.
    prefixed_lines = F.transform(
        lines(text),
        lambda line: F.when(has_words(line), F.concat(F.lit(" "), F.rtrim(line))),
    )
    return _eval_once(
        F.array_join(prefixed_lines, ""),
        lambda joined: F.when(joined != "", F.substr(joined, F.lit(2))),
    )


def words(text: Column | str) -> Column:
    """Return the tokens of a text in order as an array, or null if there are none."""
    return F.split(normalize_spaces(text), " ")


def term_counts(text: Column | str) -> Column:
    """Return the token counts of a text as ``array<struct<word, n>>`` in code-point order, or null if there are none.

    Counts come from run-length encoding the sorted tokens, which avoids a shuffle.
    """

    def run_length_encode(sorted_words: Column) -> Column:
        nullable_ends = F.transform(
            sorted_words,
            lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i),
        )
        return _eval_once(
            F.array_compact(nullable_ends),
            lambda run_ends: F.transform(
                run_ends, lambda end, i: encode_run(sorted_words, run_ends, end, i)
            ),
        )

    def encode_run(
        sorted_words: Column, run_ends: Column, end: Column, i: Column
    ) -> Column:
        run_length = end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
        return F.struct(
            F.get(sorted_words, end).alias("word"), run_length.cast("long").alias("n")
        )

    return _eval_once(F.sort_array(words(text)), run_length_encode)


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
