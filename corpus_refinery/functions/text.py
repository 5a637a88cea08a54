"""Scalar text functions, all JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, LF, VT, FF, CR. No-break and ideographic spaces are not in it.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
# A white-space run, except a single space: that one stays as it is, and most runs of a text are such.
WHITESPACE_RUN = f"{WHITESPACE}(?:{WHITESPACE}++|(?<! ))"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Trim edge U+0020 spaces, then make each ASCII white-space run one space.

    The trim runs first, so other white space at an edge becomes a single edge space.
    """
    return F.regexp_replace(F.trim(_col(text)), WHITESPACE_RUN, " ")


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points (not bytes, not UTF-16 units)."""
    return F.char_length(_col(text))


def longer_than(text: Column | str, length: int) -> Column:
    """Whether the text has more than ``length`` code points; NULL for a NULL text.

    A code point takes at most four bytes, so a text of many bytes is long without counting them.
    """
    c = _col(text)
    return F.when(F.octet_length(c) > F.lit(4 * length), F.lit(True)).otherwise(F.char_length(c) > F.lit(length))


def url_domain(url: Column | str) -> Column:
    """Third '/'-separated piece of the URL, as stored; NULL when there are fewer than three."""
    return F.get(F.split(_col(url), "/"), 2)


def url_host(url: Column | str) -> Column:
    """Host of a URL in lower case: without edge spaces, scheme, path, query, user info and port.

    One site's pages share it however their URLs are spelled. NULL for a NULL URL.
    """
    address = F.regexp_replace(F.trim(_col(url)), r"^[A-Za-z]+://", "")
    host = F.regexp_replace(F.regexp_replace(address, r"(?s)[/?#].*$", ""), r"(?s)^.*@|:[0-9]+\z", "")
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def approx_tokens(cleaned: Column | str) -> Column:
    """Pieces of the text split on single spaces, empty pieces counted: spaces plus one.

    Counted from two lengths instead of materializing the split array; in bytes, which are stored
    with the text, as a space is one byte. NULL text gives NULL.
    """
    c = _col(cleaned)
    return (F.octet_length(c) - F.octet_length(F.replace(c, F.lit(" "), F.lit(""))) + 1).cast("bigint")
