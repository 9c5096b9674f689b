"""Numeric readers for raw text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mapwright.functions._util import as_col

# A decimal number with optional sign, digits with an optional fraction (or a
# fraction alone) and an optional exponent, with surrounding white space.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Most numbers are of this kind and need no other look.
_FEW_DIGITS = r"^[0-9]{1,9}\z"
_SURROUNDING_WS = r"^\s+|\s+$"
# Sign, whole part, fraction and exponent of such a number.
_PARTS = r"^([+-]?)(\d*)\.?(\d*)[eE]([+-]?\d+)$"
# Exponents beyond this give the same: 0 or a number out of range.
_FAR = 10_000

# Money: optional '-', digits, optional '.' and one or two digits.
_AMOUNT = r"^-?\d+(\.\d{1,2})?\z"


def cast_int(c) -> Column:
    """Read text as a whole number truncated toward zero; NULL when malformed.

    Accepts ``' 7 '``, ``'7.9'`` (7), ``'-7.9'`` (-7), ``'1e2'`` (100); words,
    ``'1,200'``, ``''`` and values outside the 32-bit range give NULL.
    """
    c = as_col(c)
    plain = c.cast("string").rlike(_FEW_DIGITS)
    text = F.regexp_replace(c.cast("string"), _SURROUNDING_WS, "")
    # The fraction is cut from the text, as a cast would round a long one.
    whole = F.regexp_replace(text, r"^(?<sign>[+-]?)(?<digits>\d*)\.\d*$", "${sign}0${digits}")
    number = F.when(text.rlike("[eE]"), _cut_exponential(text)).otherwise(whole).try_cast("decimal(38,18)")
    return (F.when(plain, c.cast("string").cast("int"))
            .when(c.cast("string").rlike(_NUMBER), number.try_cast("int")))


def _cut_exponential(text) -> Column:
    """The whole part, as digits, of a number with an exponent, which says where its
    fraction begins."""
    sign, before, after, power = (F.regexp_extract(text, _PARTS, i) for i in range(1, 5))
    far = F.when(power.startswith("-"), -_FAR).otherwise(_FAR)
    power = F.greatest(F.lit(-_FAR), F.least(F.coalesce(power.try_cast("int"), far), F.lit(_FAR)))
    places = F.greatest(F.length(before) + power, F.lit(0))
    digits = F.rpad(F.substring(F.concat(before, after), F.lit(1), places), places, "0")
    return F.concat(sign, F.lit("0"), F.regexp_replace(digits, "^0+", ""))


def parse_amount(c) -> Column:
    """Read money text such as ``-12.5`` as ``decimal(18,2)``; else NULL."""
    c = as_col(c)
    return F.when(c.rlike(_AMOUNT), c.try_cast("decimal(18,2)"))


_PIECE = r"^\s*[+-]?\d+\s*$"


def date_part_sum(c) -> Column:
    """Sum of the '-'-separated integers before the first space.

    ``'2021-03-09 14:05:00'`` gives 2033 and ``'2021-02-30'`` gives 2053 (no
    calendar check).  A piece that is empty or not an integer, or a sum
    outside the 32-bit range, gives NULL.
    """
    c = as_col(c)
    pieces = F.split(F.substring_index(c, " ", 1), "-")

    def piece_int(x):
        return F.regexp_replace(x, _SURROUNDING_WS, "").try_cast("int")

    all_ints = F.forall(pieces, lambda x: x.rlike(_PIECE) & piece_int(x).isNotNull())
    total = F.aggregate(pieces, F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(piece_int(x), F.lit(0)).cast("bigint"))
    return F.when(all_ints, total.try_cast("int"))
