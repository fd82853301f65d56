"""Strict date parsing and calendar fields, independent of the session's time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import DATE_FORMATS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

_FIELD_PATTERN = re.compile("(yyyy|MM|dd|HH|mm|ss)")
_FIELD_PATTERN_OVERRIDES = {"yyyy": "(?!0000)[0-9]{4}"}


def _matches_format(text: Column, fmt: str) -> Column:
    pattern = _FIELD_PATTERN.sub(
        lambda match: _FIELD_PATTERN_OVERRIDES.get(match[0], "[0-9]{2}"), re.escape(fmt)
    )
    return (F.octet_length(text) == len(fmt.encode())) & text.rlike(rf"\A{pattern}\z")


def _to_iso_string(text: Column, fmt: str) -> Column:
    if not all(field in fmt for field in ("yyyy", "MM", "dd")):
        raise ValueError(f"Date format {fmt!r} needs yyyy, MM and dd")
    if TIMESTAMP_FORMAT.startswith(fmt):
        return text

    def render_token(token: str) -> Column:
        if not _FIELD_PATTERN.fullmatch(token):
            return F.lit(token)
        return (
            text.substr(fmt.index(token) + 1, len(token))
            if token in fmt
            else F.lit("00")
        )

    iso_format = TIMESTAMP_FORMAT if "HH" in fmt else "yyyy-MM-dd"
    return F.concat(
        *[render_token(token) for token in _FIELD_PATTERN.split(iso_format) if token]
    )


def parse_timestamp(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a string as a timestamp without time zone, using the first matching format.

    Formats consist of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and literal characters.
    Returns null unless the whole string matches, is zero-padded and is a valid date.
    Uses a regex check and a cast instead of ``to_timestamp``, which throws and catches an
    exception for every format that does not match.
    """
    candidates = [
        F.when(
            _matches_format(text, fmt),
            _to_iso_string(text, fmt).try_cast("timestamp_ntz"),
        )
        for fmt in formats
    ]
    return F.coalesce(*candidates)


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Return calendar year, month, ISO week and English weekday, keyed by curated column name."""
    date = timestamp.cast("date")
    return {
        "transaction_year": F.year(date),
        "transaction_month": F.month(date),
        "transaction_week": F.weekofyear(date),
        "day_of_week": F.get(F.lit(WEEKDAYS), F.weekday(date)),
    }


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in seconds, truncated toward zero.

    Avoids ``timestampdiff``, which would adjust for daylight saving time.
    """
    return (end - start).cast("bigint")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the ISO week."""
    return F.trunc(timestamp.cast("date"), "week")
