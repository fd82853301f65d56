"""Deterministic PII masking with salted hashes, so equal values still match after masking."""

from __future__ import annotations

import os

from pyspark.sql import Column
from pyspark.sql import functions as F

SALT_ENV_VAR = "PII_SALT"

# The placeholder for null values, and the number of hex digits kept from all other values' hashes.
NULL_MASK = "MASKED_NULL"
MASK_LENGTH = 16


class MissingSaltError(ValueError):
    """Raised when no salt is set. A public default salt would allow dictionary attacks."""


def resolve_salt(salt: str | None = None) -> str:
    """Return the given salt, falling back to the environment variable."""
    resolved = salt or os.environ.get(SALT_ENV_VAR)
    if not resolved:
        raise MissingSaltError(f"Masking needs a salt: pass one or set {SALT_ENV_VAR}")
    return resolved


def mask(value: Column, salt: str) -> Column:
    """Return the truncated SHA-256 of ``<value>_<salt>``, without normalizing the value."""
    digest = F.sha2(F.concat(value.cast("string"), F.lit(f"_{salt}")), 256)
    return F.coalesce(F.substring(digest, 1, MASK_LENGTH), F.lit(NULL_MASK))
