"""Date and time functions.

Parsing is strict where a pattern is given: the whole value must match the
pattern with exact field widths and name a real calendar date and time, else
the result is NULL.  Timestamps are read as wall-clock time; epoch seconds are
computed from the fields, so results do not depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from mapwright.functions._util import as_col

# Pattern letters understood by ``change_date_format`` and the width of the
# field each stands for.  Every other character is literal text.
PATTERN_FIELDS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}
_FIELD_RE = re.compile("|".join(sorted(PATTERN_FIELDS, key=len, reverse=True)))


def _pattern_parts(pattern: str):
    pos = 0
    for m in _FIELD_RE.finditer(pattern):
        if m.start() > pos:
            yield False, pattern[pos:m.start()]
        yield True, m.group(0)
        pos = m.end()
    if pos < len(pattern):
        yield False, pattern[pos:]


def pattern_regex(pattern: str) -> str:
    """Regex matching the whole value in the exact shape of ``pattern``."""
    out = []
    for is_field, text in _pattern_parts(pattern):
        out.append(r"\d{%d}" % PATTERN_FIELDS[text] if is_field else re.escape(text))
    return "^" + "".join(out) + r"\z"


def spark_pattern(pattern: str) -> str:
    """Spark datetime pattern for ``pattern``, with literal text quoted."""
    out = []
    for is_field, text in _pattern_parts(pattern):
        out.append(text if is_field else "'" + text.replace("'", "''") + "'")
    return "".join(out)


def parse_date(c, pattern: str) -> Column:
    """Strictly parse text with ``pattern`` into a date; time of day is dropped."""
    c = as_col(c)
    return F.when(c.rlike(pattern_regex(pattern)),
                  F.try_to_date(c, spark_pattern(pattern)))


def change_date_format(c, in_pattern: str, out_pattern: str) -> Column:
    """Parse with one pattern and print with another; NULL when unreadable."""
    return F.date_format(parse_date(c, in_pattern), spark_pattern(out_pattern))


def is_iso_date(c) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` and a real calendar date."""
    c = as_col(c)
    return F.coalesce(c.rlike(r"^\d{4}-\d{2}-\d{2}\z")
                      & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit(False))


def iso_date(c) -> Column:
    """The date of an exact ``yyyy-MM-dd`` text, else NULL."""
    return parse_date(c, "yyyy-MM-dd")


def year_month(c) -> Column:
    """``yyyy-MM`` of an exact ``yyyy-MM-dd`` text, else NULL."""
    c = as_col(c)
    return F.when(is_iso_date(c), F.substring(c, 1, 7))


_LENIENT = r"(?s)^\s*(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?\s*\z"


def lenient_date(c) -> Column:
    """Read a date the forgiving way.

    Surrounding white space is ignored; the value is a 4-digit year, '-', a
    1- or 2-digit month, '-', a 1- or 2-digit day, optionally followed by a
    space or 'T' and anything.  It must name a real calendar date.
    """
    c = as_col(c)
    y = F.regexp_extract(c, _LENIENT, 1)
    m = F.lpad(F.regexp_extract(c, _LENIENT, 2), 2, "0")
    d = F.lpad(F.regexp_extract(c, _LENIENT, 3), 2, "0")
    return F.when(c.rlike(_LENIENT),
                  F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def format_date(c, out_pattern: str = "MM/dd/yyyy") -> Column:
    """Read a date leniently and print it with ``out_pattern``."""
    return F.date_format(lenient_date(c), spark_pattern(out_pattern))


_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def _ts_fields(c):
    c = as_col(c)
    day = F.when(c.rlike(_TS), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
    hh = F.substring(c, 12, 2).try_cast("int")
    mi = F.substring(c, 15, 2).try_cast("int")
    ss = F.substring(c, 18, 2).try_cast("int")
    ok = day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    return day, hh, mi, ss, ok


def strict_timestamp_seconds(c) -> Column:
    """Epoch seconds of ``yyyy-MM-dd HH:mm:ss`` text read as UTC, else NULL.

    The whole value must match with exact widths (24-hour clock) and name a
    real date and time.  Computed from the fields, independent of the session
    time zone.
    """
    day, hh, mi, ss, ok = _ts_fields(c)
    secs = (F.unix_date(day).cast("bigint") * 86400 + hh * 3600 + mi * 60 + ss)
    return F.when(ok, secs.cast("bigint"))


def strict_timestamp_ntz(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a wall-clock ``timestamp_ntz``, else NULL."""
    day, hh, mi, ss, ok = _ts_fields(c)
    return F.when(ok, F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                           hh, mi, ss.cast("decimal(8,6)")))


def seconds_to_ntz(seconds) -> Column:
    """Epoch seconds as a wall-clock ``timestamp_ntz`` (UTC), time-zone free."""
    s = as_col(seconds)
    day = F.date_from_unix_date(F.floor(s / 86400).cast("int"))
    rem = s - F.floor(s / 86400) * 86400
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.floor(rem / 3600).cast("int"), F.floor(rem % 3600 / 60).cast("int"),
                                (rem % 60).cast("decimal(8,6)"))


def epoch_seconds(c, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Unix seconds of text in ``pattern``; NULL when it does not match.

    The default 24-hour pattern is evaluated field by field and is independent
    of the session time zone; other patterns use Spark's parser in the session
    time zone.
    """
    if pattern == "yyyy-MM-dd HH:mm:ss":
        return strict_timestamp_seconds(c)
    c = as_col(c)
    return F.unix_timestamp(F.when(c.rlike(pattern_regex(pattern)),
                                   F.try_to_timestamp(c, F.lit(spark_pattern(pattern)))))


def load_timestamp() -> Column:
    """The query time, the same on every row of one query."""
    return F.current_timestamp()
