"""The types that raw texts fit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mapwright.functions.dates import is_iso_date

# Column types from narrow to wide; a column gets the first that all its values fit.
TYPES = {"int": "int", "bigint": "bigint", "double": "double", "date": "date", "timestamp": "timestamp_ntz",
         "boolean": "boolean", "string": "string"}


def type_checks(value: Column) -> dict[str, Column]:
    """Per type, whether a text fits it."""
    whole = value.rlike(r"^[+-]?[0-9]+\z")
    # A cast that fails is slow, so only digits are cast, and not to int, which ids often exceed.
    number = F.when(whole, value).try_cast("bigint")
    time = value.rlike(r"^.{10}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z")
    return {
        "int": whole & F.coalesce(number.between(-2**31, 2**31 - 1), F.lit(False)),
        "bigint": whole & number.isNotNull(),
        "double": value.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
        "date": is_iso_date(value),
        "timestamp": time & is_iso_date(F.substring(value, 1, 10)),
        "boolean": value.rlike(r"^(?i:true|false)\z"),
        "string": F.lit(True),
    }


def fitting_types(value: Column) -> Column:
    """The types a text fits, as bits in the order of ``TYPES``.

    A text is a number, a time, a boolean or none of them, so the checks stop at the
    first kind that fits: whole numbers are decimals too, and dates are times.
    """
    fits = type_checks(value)
    bit = {name: 1 << i for i, name in enumerate(TYPES)}
    text = bit["string"]
    return (F.when(~value.rlike("^[-+.0-9tTfF]"), text)
            .when(fits["int"], text | bit["double"] | bit["bigint"] | bit["int"])
            .when(fits["bigint"], text | bit["double"] | bit["bigint"])
            .when(fits["double"], text | bit["double"])
            .when(fits["timestamp"], F.when(F.length(value) == 10, text | bit["timestamp"] | bit["date"])
                  .otherwise(text | bit["timestamp"]))
            .when(fits["boolean"], text | bit["boolean"]).otherwise(text))


def narrowest_type(bits: Column) -> Column:
    """The first of ``TYPES`` whose bit is set; NULL for a column without values."""
    return F.coalesce(*[F.when(bits.bitwiseAND(1 << i) != 0, name) for i, name in enumerate(TYPES)])
