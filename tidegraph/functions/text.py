"""Text decoding, splitting and tokenizing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters other than these separate words: ASCII letters, digits and underscore.
WORD_SEPARATOR = r"[^A-Za-z0-9_]+"


def decode_utf8(binary: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def is_valid_utf8(binary: Column) -> Column:
    return F.is_valid_utf8(binary.cast("string"))


def split_dropping_trailing(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter the way line-oriented parsers do.

    Leading and inner empty pieces are kept, trailing empty pieces are dropped,
    and text without the delimiter (even empty text) is one piece. Text made of
    delimiters only therefore gives no pieces.
    """
    quoted = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    stripped = F.regexp_replace(text, f"(?:{quoted})+\\z", "")
    return (F.when(text.isNull(), F.lit(None))
            .when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def word_tokens(text: Column, separator: str = WORD_SEPARATOR) -> Column:
    """Lower-case (Unicode rules), split on runs of separator characters, drop empties."""
    return F.filter(F.split(F.lower(text), separator, -1), lambda t: t != "")


def has_visible_char(text: Column) -> Column:
    """True when the text holds a character that is not white space.

    White space is Java's definition: space separators except the no-break
    spaces U+00A0, U+2007 and U+202F, plus tab, line feed, vertical tab, form
    feed, carriage return and U+001C to U+001F.
    """
    return text.rlike(r"\P{javaWhitespace}")


def strip_space(text: Column) -> Column:
    """Remove surrounding ASCII white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def url_path(url: Column) -> Column:
    """The part of a url before the first '?'."""
    return F.substring_index(url, "?", 1)
