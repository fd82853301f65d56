"""Strict parsing of strings to numbers. Invalid values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tillroll.functions.dates import parse_timestamp
from tillroll.functions.text import ASCII_WHITE_SPACE

_PADDING_PATTERN = f"[{ASCII_WHITE_SPACE}]*+"
_INTEGER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?[0-9]++{_PADDING_PATTERN}\z"
_DECIMAL_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING_PATTERN}\z"


def _to_decimal(text: Column, data_type: DecimalType) -> Column:
    # Check the magnitude as a double first, so extreme exponents such as 1e-999999999 never reach
    # the decimal cast, where rescaling them would take minutes.
    magnitude = F.abs(text.try_cast("double"))
    return F.when(
        magnitude < 10.0 ** -(data_type.scale + 1), F.lit(0).cast(data_type)
    ).when(magnitude < 10.0**data_type.precision, text.try_cast(data_type))


def convert_text(text: Column, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values.

    Integers allow only an optional sign and ASCII digits, so ``7.0`` is invalid. Decimals also
    allow a point and an exponent, and round half away from zero; ``1,299.00`` and ``NaN`` are
    invalid. Both allow surrounding ASCII whitespace.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return F.when(text.rlike(_DECIMAL_PATTERN), _to_decimal(text, data_type))
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    return text.try_cast(data_type)
