"""Times and numbers that the text of CSV cells stands for, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_NUMBER = r"^[+-]?[0-9]+([.,][0-9]+)?\z"
_WHOLE = r"^[+-]?[0-9]+\z"

#: Types that a column of text may get, the first fitting one first. Text that fits none stays ``string``.
TYPES = ("timestamp", "bigint", "double", "boolean")


def time_value(text: Column) -> Column:
    """The UTC time written as ``2026-02-26 19:46:03``, with up to 6 decimals; else null."""
    return F.when(text.rlike(_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def number_value(text: Column) -> Column:
    """The number written with an optional sign and a decimal point or comma; else null."""
    return F.when(text.rlike(_NUMBER), F.replace(text, F.lit(","), F.lit(".")).try_cast("double"))


def typed_value(text: Column, kind: str) -> Column:
    """``text`` as a value of this type, or null where it does not fit as it stands."""
    if kind == "timestamp":
        return time_value(text)
    if kind == "bigint":
        return F.when(text.rlike(_WHOLE), text.try_cast("bigint"))
    if kind == "double":
        return F.when(text == "NaN", F.lit(float("nan"))).otherwise(number_value(text))
    if kind == "boolean":
        return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")
    return text


def fitting_types(text: Column) -> Column:
    """Bit set of the :data:`TYPES` that ``text`` fits; null for a null."""
    bits = [F.when(typed_value(text, kind).isNotNull(), F.lit(1 << i)).otherwise(0) for i, kind in enumerate(TYPES)]
    return F.when(text.isNotNull(), sum(bits[1:], bits[0]))


def first_type(bits: Column) -> Column:
    """The first of the :data:`TYPES` in a bit set, ``string`` for an empty one or null."""
    fits = [F.when(bits.bitwiseAND(F.lit(1 << i)) != 0, F.lit(kind)) for i, kind in enumerate(TYPES)]
    return F.coalesce(*fits, F.lit("string"))
