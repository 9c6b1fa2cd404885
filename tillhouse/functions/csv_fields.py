"""Strict RFC 4180 parsing of single-line CSV records.

Spark's built-in CSV reader silently repairs stray and unclosed quotes, and maps columns by position across
files. The loader must reject such lines and map columns using each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching in linear time and constant stack space for lines of any length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^",]*+'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes. Return null for invalid quoting or invalid UTF-8."""
    terminated = F.concat(line, F.lit(","))
    return F.when(
        F.is_valid_utf8(line)
        & terminated.rlike(rf'\A(?:(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT}),)++\z'),
        F.regexp_extract_all(
            terminated, F.lit(rf'\G"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'), 1
        ),
    )


def is_simply_quoted(line: Column) -> Column:
    """Return true if every field is quoted and has no embedded quotes, so the line can be split on quotes.

    Invalid UTF-8 bytes appear to the regex as U+FFFD, so lines with that character fall back to ``split_fields``.
    """
    return line.rlike(r'\A"[^"\uFFFD]*+(?:","[^"\uFFFD]*+)*+"\z')


def field_value(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``split_fields``. Return null for an empty field."""
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))
