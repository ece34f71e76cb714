"""Text helpers shared by the operators.

Words are runs of characters other than space and the control characters tab
to carriage return; ``bytes.split()`` cuts at exactly those six, and
``bytes.lower()`` changes only A to Z.
"""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The same word pattern for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"


def utf8(text: str | Column) -> Column:
    """A text column as UTF-8 bytes, null read as the empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def give_back_memory() -> None:
    """Return what this Python worker has freed to the system. Workers serve
    many tasks and would keep it otherwise, beside the JVM's own memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)


def id_remainder(key: str | Column, divisor: int) -> Column:
    """CRC-32 of a key's text form modulo ``divisor``: a split of the rows
    that is the same on every run."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string").cast("binary")) % divisor
