"""Parsers for ``<id> <class>`` record lines and ``x1,x2,...`` point lines. Malformed lines parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farflung.functions.vectors import is_valid_vector


def parse_record(line: Column | str) -> Column:
    """Parse a line of space-separated fields into ``struct<record_id, label>``.

    The first field is a 64-bit integer and the second, even if empty, is the label. Extra fields and trailing
    spaces are ignored.
    """
    trimmed = F.rtrim(line)
    record_id = F.substring_index(trimmed, " ", 1).try_cast("long")
    label = F.substring_index(F.substring_index(trimmed, " ", 2), " ", -1)
    is_valid = trimmed.rlike("^[+-]?[0-9]+ ") & record_id.isNotNull()
    return F.when(
        is_valid, F.struct(record_id.alias("record_id"), label.alias("label"))
    )


def parse_point(line: Column | str) -> Column:
    """``array<double>`` from comma-separated finite decimals.

    Signs, exponents, spaces around a number and commas at the end of the line are allowed.
    """
    trimmed = F.rtrim(line, F.lit(","))
    vec = F.split(trimmed, ",").try_cast("array<double>")
    # The cast alone would also accept tabs, hexadecimal numbers and type suffixes such as 1d.
    return F.when(trimmed.rlike(r"\A[0-9eE+\-., ]++\z") & is_valid_vector(vec), vec)
