"""Deterministic content-hash keys.

A list of fields is encoded unambiguously and null-aware: each non-null field
as ``<UTF-8 byte length>:<value>``, each null as ``~``, all concatenated with no
separator.  The key is the lower-case hex MD5 of the encoding's UTF-8 bytes.
Length prefixes keep ``('a,b', 'c')`` and ``('a', 'b,c')`` apart, and the tilde
keeps a null apart from every string (``concat_ws`` would skip nulls and so
collide).  Everything is a built-in expression, so it runs in whole-stage
codegen with native MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_field(c) -> Column:
    text = _as_column(c).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def encode_fields(*cols) -> Column:
    """The unambiguous text encoding of the given fields (never null)."""
    return F.concat(*[encode_field(c) for c in cols])


def row_md5(*cols) -> Column:
    """Lower-case hex MD5 of :func:`encode_fields` over ``cols``."""
    return F.md5(encode_fields(*cols))
