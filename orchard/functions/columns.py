"""Cleaning, parsing, bucketing and rendering expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the ASCII controls TAB..CR, the separators FS, GS, RS
# and US (0x1C-0x1F), space, NEL, no-break space, ogham space mark, the
# en quad..hair space block, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.  Written as one
# character class that both Java regexes and RE2 accept.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A review time written exactly as yyyy-MM-dd HH:mm:ss with ASCII digits.
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
# A grocery day written as M/D/YYYY with one or two digit month and day.
US_DATE_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

_col = F.col


def as_col(c) -> Column:
    return _col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(as_col(c), _EDGE_WHITESPACE, "")


def clean_label(c) -> Column:
    """Strip Unicode white space; empty results become null. Case, accents
    and inner spacing are kept exactly."""
    s = strip_ws(c)
    return F.when(s != "", s)


def is_blank(c) -> Column:
    """True for a non-null string that is empty or only white space."""
    c = as_col(c)
    return c.isNotNull() & (strip_ws(c) == "")


def numeric_id(c) -> Column:
    """Digit-only text (after stripping white space) as a bigint, else null.

    Leading zeros vanish ('007' is 7). Signs, decimals, exponents, other
    symbols and values past the signed 64-bit range give null.
    """
    s = strip_ws(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))


def composite_key(*cols, sep: str = "-") -> Column:
    """Join text columns with ``sep``, reading null as empty text."""
    return F.concat_ws(sep, *[F.coalesce(as_col(c), F.lit("")) for c in cols])


def parse_review_time(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text naming a real calendar time, read as
    UTC. Anything else (other layouts, impossible days, hour 24, second 60,
    year 0000) gives null. The result does not depend on the session time zone."""
    c = as_col(c)

    def part(i):
        return F.regexp_extract(c, TIMESTAMP_TEXT, i).cast("int")

    ok = (c.rlike(TIMESTAMP_TEXT) & (part(1) >= 1) & (part(4) < 24) & (part(5) < 60)
          & (part(6) < 60))
    return F.when(ok, F.try_make_timestamp(
        part(1), part(2), part(3), part(4), part(5), part(6).cast("decimal(8,6)"),
        F.lit("UTC")))


def parse_us_date(c) -> Column:
    """Parse ``M/D/YYYY`` text naming a real day into a date, else null."""
    c = as_col(c)
    return F.when(c.rlike(US_DATE_TEXT),
                  F.call_function("try_to_date", c, F.lit("M/d/yyyy")))


def _utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_date(c) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return _utc_date(as_col(c))


def year_month(day) -> Column:
    """``yyyy-MM`` of a date column."""
    return F.date_format(as_col(day), "yyyy-MM")


def crc32_bucket(c, n: int) -> Column:
    """Bucket of a text key: CRC-32 of its UTF-8 bytes modulo ``n``; a null
    key goes to bucket 0. Stable across engines and runs, unlike Spark's own
    partitioning hash."""
    c = as_col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(
        F.pmod(F.crc32(c.cast("binary")), F.lit(n))).cast("int")


def scaled_support(support, n_chunk, n_total) -> Column:
    """Smallest integer count that meets ``support`` scaled to a chunk's share
    of the baskets: the least c with c * n_total >= support * n_chunk."""
    support, n_chunk, n_total = (F.lit(x) if isinstance(x, int) else as_col(x)
                                 for x in (support, n_chunk, n_total))
    return F.call_function("div", support * n_chunk + n_total - 1, n_total)


def render_itemset(c, quote: bool) -> Column:
    """Render a sorted itemset as ``('a', 'b')`` (text) or ``(1, 2)``
    (numbers). A singleton has no trailing comma. Quotes and backslashes inside
    text items are backslash-escaped."""
    c = as_col(c)
    if quote:
        items = F.transform(c, lambda x: F.concat(
            F.lit("'"),
            F.regexp_replace(F.regexp_replace(x, r"\\", r"\\\\"), "'", r"\\'"),
            F.lit("'")))
    else:
        items = F.transform(c, lambda x: x.cast("string"))
    return F.concat(F.lit("("), F.array_join(items, ", "), F.lit(")"))


def split_join_fields(c, positions, sep: str = ",", out_sep: str | None = None) -> Column:
    """Split delimited text, keep the fields at ``positions`` (0-based) and
    join them again with ``out_sep`` (default ``sep``); a missing field reads
    as empty text."""
    parts = F.split(as_col(c), _regex_quote(sep))
    picked = [F.coalesce(F.get(parts, F.lit(p)), F.lit("")) for p in positions]
    return F.concat_ws(sep if out_sep is None else out_sep, *picked)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
