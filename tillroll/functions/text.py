"""Normalize inconsistently formatted labels and names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import CATEGORY_ALIASES

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Every character with Unicode's White_Space property.
WHITE_SPACE = ASCII_WHITE_SPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

_CASED_CHARS = r"a-zA-Z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_BEFORE_WORD_PATTERN = f"[^ {_CASED_CHARS}](?=[{_CASED_CHARS}])"
_WORD_BREAK_MARKER = "x\x01x "
_NAME_SEPARATORS = r"[-_\p{IsWhite_Space}]++"

# Fast path: most values are already normalized, like "Desk Lamp T40", and need only this match.
_NORMALISED_NAME_PATTERN = r"\A[A-Z][a-z]*+[0-9]*+(?: [A-Z][a-z]*+[0-9]*+)*+\z"

# Most other names look like "DESK_LAMP_T40" and need only ``replace`` and ``initcap``.
_PLAIN_WORDS_PATTERN = r"\A *+[A-Za-z]++[0-9]*+(?:[-_ ][A-Za-z]++[0-9]*+)*+ *+\z"


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces that ``trim`` keeps."""
    return F.btrim(text, F.lit(characters))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or contains only ASCII whitespace."""
    return text.isNull() | (strip(text, ASCII_WHITE_SPACE) == "")


def title_case(text: Column) -> Column:
    """Capitalize each letter that does not follow a cased letter: ``o'neil`` becomes ``O'Neil``.

    ``initcap`` only treats spaces as word boundaries, so a temporary marker ending in a space is
    inserted after punctuation, digits and uncased scripts. The marker starts with a letter, like
    the word that follows it, so the Greek sigma in ``ΑΣ.Α`` is not lowercased as a final sigma.
    """
    with_markers = F.regexp_replace(
        text, _BEFORE_WORD_PATTERN, "$0" + _WORD_BREAK_MARKER
    )
    return F.replace(F.initcap(with_markers), F.lit(_WORD_BREAK_MARKER))


def standard_label(text: Column) -> Column:
    """Strip a city or payment label and convert it to title case."""
    return F.when(text.rlike(_NORMALISED_NAME_PATTERN), text).otherwise(
        title_case(strip(text))
    )


def standard_category(
    text: Column, aliases: Mapping[str, str] = CATEGORY_ALIASES
) -> Column:
    """Strip and upper-case a category, then map it to its label in ``aliases`` if there is one."""
    normalized = F.upper(strip(text))
    if not aliases:
        return normalized
    alias_map = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
    # Trimming spaces is much cheaper than stripping all whitespace, and usually enough.
    return F.coalesce(
        alias_map[F.upper(F.trim(text))], alias_map[normalized], normalized
    )


def standard_product_name(text: Column) -> Column:
    """Title case with single spaces between words: ``BUNK_bed-deluxe`` gives ``Bunk Bed Deluxe``.

    Separators become spaces after the name is stripped, so one at either end leaves a space.
    """
    space_separated = F.regexp_replace(F.lower(strip(text)), _NAME_SEPARATORS, " ")
    space = F.lit(" ")
    plain_words = F.replace(
        F.replace(F.trim(text), F.lit("-"), space), F.lit("_"), space
    )
    return (
        F.when(text.rlike(_NORMALISED_NAME_PATTERN), text)
        .when(text.rlike(_PLAIN_WORDS_PATTERN), F.initcap(plain_words))
        .otherwise(title_case(space_separated))
    )
