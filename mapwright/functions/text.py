"""String, regex and array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mapwright.functions._util import as_col

# White space as Java's ``\s`` defines it: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# A value "starts like a date": four digits, '-', two digits, '-', two digits.
# ``\d`` is ASCII-only in Java regexes, and ``^`` anchors at the very start.
DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"

# Characters a date-time can hold: ASCII digits, ':', tab, space and '-'.
DATETIME_CHARS = r"[^0-9:\t -]"

# Characters kept by the text scrubber: ASCII letters and digits plus
# ! @ # $ % ^ & * ( ) _ = + [ ] ? " ' : ; < > . and '-'.
TEXT_CHARS = r"""[^0-9A-Za-z!@#$%^&*()_=+\[\]?"':;<>.-]"""


def split_item(c, sep: str, i: int) -> Column:
    """Split on the regex ``sep`` and take 0-based item ``i``; NULL if absent."""
    return F.get(F.split(as_col(c), sep), F.lit(i))


def code_numeric_part(c) -> Column:
    """Second hyphen-separated token of a code, leading zeros kept.

    ``'AB-007'`` gives ``'007'``, ``'AB-'`` gives ``''`` and a value without
    a hyphen gives NULL.
    """
    return split_item(c, "-", 1)


def concat_columns(names) -> Column:
    """Concatenate columns as text with no separator; any NULL gives NULL.

    ``names`` is a list of column names or a pipe-separated string.
    """
    if isinstance(names, str):
        names = names.split("|")
    return F.concat(*[as_col(n).cast("string") for n in names])


def keep_datetime_chars(c) -> Column:
    """Keep only ASCII digits, '-', ':', tab and space."""
    return F.regexp_replace(as_col(c), DATETIME_CHARS, "")


def keep_text_chars(c) -> Column:
    """Keep ASCII letters, digits and the listed punctuation.

    Spaces, commas, slashes, control characters and accented letters are
    removed.
    """
    return F.regexp_replace(as_col(c), TEXT_CHARS, "")


def flag_too_long(c, n: int = 4000) -> Column:
    """True when the text has more than ``n`` characters (code points)."""
    return F.length(as_col(c)) > F.lit(n)


def flag_unknown(c, more: str = "more", less: str = "less") -> Column:
    """``more`` when the text contains 'unknown' in any ASCII letter case."""
    return F.when(as_col(c).rlike("(?i)unknown"), F.lit(more)).otherwise(F.lit(less))


def squeeze_whitespace(c) -> Column:
    """Turn every run of white space into a single space; no trimming."""
    return F.regexp_replace(as_col(c), WHITESPACE_CLASS + "+", " ")


def flag_date_shape(c, more: str = "more", less: str = "less") -> Column:
    """``more`` when the text starts like a date or contains ``NULL``."""
    return (F.when(as_col(c).rlike(DATE_PREFIX + "|NULL"), F.lit(more))
            .otherwise(F.lit(less)))


def blank_non_date(c) -> Column:
    """Replace a value that does not start like a date with ``''``.

    The whole value is blanked, across line breaks; NULL stays NULL.
    """
    c = as_col(c)
    return F.when(c.rlike(DATE_PREFIX), c).when(c.isNotNull(), F.lit(""))


def null_non_date(c) -> Column:
    """Keep values that start like a date; everything else becomes NULL."""
    c = as_col(c)
    return F.when(c.rlike(DATE_PREFIX), c)


def regex_replace_by_column(c, pattern, repl) -> Column:
    """Regex replacement with pattern and replacement taken from columns.

    Spark's NULL rule applies: a NULL pattern or replacement gives NULL.
    """
    return F.regexp_replace(as_col(c), as_col(pattern), as_col(repl))


def typed_literal(value, dtype: str = "string") -> Column:
    """A constant column of a fixed type, a typed NULL included."""
    return F.lit(value).cast(dtype)


def trim_whitespace(c) -> Column:
    """Remove surrounding white space (Java ``\\s``), not only spaces."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")
