"""Byte and text expressions.

``decode_utf8`` reads bytes as UTF-8 and replaces each maximal ill-formed
subsequence with one U+FFFD, the Unicode standard's recommended practice, so
that bad bytes stay visible instead of failing the job. A bare cast from binary
to string would keep the invalid bytes inside the string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c) -> Column:
    """Bytes to text; null stays null, empty bytes give the empty string."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8_bytes(c) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms, surrogates or truncation)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def byte_length(c) -> Column:
    """Length in bytes as bigint; null stays null."""
    return F.octet_length(_col(c)).cast("bigint")
