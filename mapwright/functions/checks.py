"""Validity checks and canonical forms for invoice fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mapwright.functions._util import as_col
from mapwright.functions.dates import is_iso_date
from mapwright.functions.numbers import cast_int

# Checks applied to raw invoice lines, in the order their reasons are listed.
LINE_CHECKS = ("bad_date", "bad_quantity", "bad_invoice_id", "bad_line_number", "bad_commodity")

_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_check_failures(accounting_date="accounting_date", quantity="quantity",
                        invoice_id="invoice_id", invoice_line_number="invoice_line_number",
                        erp_commodity_id="erp_commodity_id") -> Column:
    """Array of failed check names, in check order; empty when the line is valid.

    Checks run on the raw text, without trimming, and NULL fails:

    * ``bad_date``: not exactly ``yyyy-MM-dd`` naming a real calendar date
    * ``bad_quantity``: quantity does not read as a whole number above 0
    * ``bad_invoice_id``: not exactly 10 ASCII digits
    * ``bad_line_number``: not 1 to 4 ASCII digits without a leading 0
    * ``bad_commodity``: not five ASCII capitals, '-', five ASCII digits
    """
    ok = [
        is_iso_date(accounting_date),
        F.coalesce(cast_int(quantity) > 0, F.lit(False)),
        F.coalesce(as_col(invoice_id).rlike(r"^[0-9]{10}\z"), F.lit(False)),
        F.coalesce(as_col(invoice_line_number).rlike(r"^[1-9][0-9]{0,3}\z"), F.lit(False)),
        F.coalesce(as_col(erp_commodity_id).rlike(r"^[A-Z]{5}-[0-9]{5}\z"), F.lit(False)),
    ]
    return F.array_compact(F.array(*[F.when(~good, F.lit(name))
                                     for name, good in zip(LINE_CHECKS, ok)]))


def canonical_city(c) -> Column:
    """Squeeze white space runs to one space, trim, and lower-case."""
    squeezed = F.regexp_replace(as_col(c), r"[ \t\n\x0B\f\r]+", " ")
    return F.lower(F.regexp_replace(squeezed, r"^ | $", ""))


def canonical_commodity(c) -> Column:
    """Canonical commodity code, or NULL when the value is not a code.

    Surrounding white space is removed and ASCII letters upper-cased; five
    letters followed directly by five digits get the missing '-'.  Only the
    form ``AAAAA-ddddd`` counts as a code.
    """
    trimmed = F.regexp_replace(as_col(c), r"^\s+|\s+$", "")
    upper = F.translate(trimmed, _ASCII_LOWER, _ASCII_UPPER)
    fixed = F.regexp_replace(upper, r"^([A-Z]{5})([0-9]{5})$", "$1-$2")
    return F.when(fixed.rlike(r"^[A-Z]{5}-[0-9]{5}\z"), fixed)


def says_unknown(c) -> Column:
    """True when the text contains 'unknown' in any ASCII letter case; NULL is false."""
    return F.coalesce(as_col(c).rlike("(?i)unknown"), F.lit(False))
