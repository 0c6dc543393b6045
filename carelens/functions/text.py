"""Text cleaning and parsing expressions for raw extract columns.

Every raw column arrives as a nullable string. These helpers turn the text
into typed values with JVM-side expressions only, so they stay inside
whole-stage code generation.

Each helper has a ``*_sql`` form that returns Spark SQL text for an input
given as SQL text (a column name is valid SQL text). Plans compose the text
and cross into the JVM once per output column with ``F.expr``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction,
# optional exponent. Anything else (commas, '%', words, 'NaN') is not a number.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Unsigned digits with an optional fraction and no surrounding space: the
# common form, which needs no cleaning before the cast.
PLAIN_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?$"

# Volume-band labels of the care extract and the codes they become, applied
# in this order, case-sensitive, each replacing from the word to the end.
VOLUME_BAND_CODES = (("Low", "1"), ("Medium", "2"), ("High", "3"))

# Marker text of an unavailable star rating and its replacement.
UNAVAILABLE_MARKER = ("Not", "0")


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_space_sql(expr: str) -> str:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return f"regexp_replace({expr}, {sql_string(r'^\s+|\s+$')}, '')"


def rewrite_from_word_sql(expr: str, word: str, replacement: str) -> str:
    """Replace the text from the first occurrence of ``word`` to the end.

    Matching is case-sensitive; text without the word is unchanged and
    NULL stays NULL.
    """
    pattern = "(?s)" + "".join("\\" + c if not c.isalnum() else c for c in word) + ".*"
    return f"regexp_replace({expr}, {sql_string(pattern)}, {sql_string(replacement)})"


def rewrite_labels_sql(expr: str, labels=VOLUME_BAND_CODES) -> str:
    """Apply ``rewrite_from_word_sql`` for each (word, code) pair in order."""
    out = expr
    for word, code in labels:
        out = rewrite_from_word_sql(out, word, code)
    return out


def replace_sentinel_sql(expr: str, marker: str = UNAVAILABLE_MARKER[0],
                         value: str = UNAVAILABLE_MARKER[1]) -> str:
    """Rewrite a missing-value marker (and anything after it) to ``value``."""
    return rewrite_from_word_sql(expr, marker, value)


def parse_decimal_sql(expr: str, precision: int = 10, scale: int = 0) -> str:
    """Parse text into ``decimal(precision, scale)``; bad text gives NULL.

    Surrounding white space is ignored. The text must be a plain decimal
    number; it is rounded half away from zero to ``scale`` places, and a
    value that does not fit the precision gives NULL instead of an error.
    """
    text = strip_space_sql(expr)
    return (f"CASE WHEN {text} RLIKE {sql_string(NUMBER_PATTERN)} "
            f"THEN try_cast({text} AS DECIMAL({precision},{scale})) END")


def parse_score_sql(expr: str, labels=None, precision: int = 10) -> str:
    """A curated whole-number score: optional label rewriting, then parsing.

    Plain unsigned numbers, the bulk of every extract, take a single pattern
    test and a cast; only other text goes through rewriting and cleaning.
    """
    slow_input = expr if labels is None else rewrite_labels_sql(expr, labels)
    return (f"CASE WHEN {expr} RLIKE {sql_string(PLAIN_NUMBER_PATTERN)} "
            f"THEN try_cast({expr} AS DECIMAL({precision},0)) "
            f"ELSE {parse_decimal_sql(slow_input, precision, 0)} END")


def parse_rating_sql(expr: str) -> str:
    """A curated star rating: 'Not ...' becomes 0, then ``decimal(1,0)``."""
    return parse_decimal_sql(replace_sentinel_sql(expr), 1, 0)


def strip_space(expr: str) -> Column:
    return F.expr(strip_space_sql(expr))


def rewrite_from_word(expr: str, word: str, replacement: str) -> Column:
    return F.expr(rewrite_from_word_sql(expr, word, replacement))


def replace_sentinel(expr: str, marker: str = UNAVAILABLE_MARKER[0],
                     value: str = UNAVAILABLE_MARKER[1]) -> Column:
    return F.expr(replace_sentinel_sql(expr, marker, value))


def parse_decimal(expr: str, precision: int = 10, scale: int = 0) -> Column:
    return F.expr(parse_decimal_sql(expr, precision, scale))


def parse_score(expr: str, labels=None) -> Column:
    return F.expr(parse_score_sql(expr, labels))


def parse_rating(expr: str) -> Column:
    return F.expr(parse_rating_sql(expr))
