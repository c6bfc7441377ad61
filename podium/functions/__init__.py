"""Column expressions shared by the jobs; all but name folding stay JVM-side."""

from podium.functions.keys import encode_fields, row_md5

__all__ = ["encode_fields", "row_md5"]
