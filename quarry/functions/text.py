"""Word and line expressions.

The word rule: a line is split at every space character (U+0020), keeping empty pieces;
each piece is lower-cased with the Unicode default mapping, and its word is the longest
leading run of the ASCII letters a-z. Empty words are dropped. So tabs, carriage returns,
digits, punctuation and accented letters end a word: ``don't`` gives ``don``, ``café``
gives ``caf``, and ``"Quoted`` or ``42nd`` give nothing.

``line_words`` evaluates the rule in one regular-expression pass per line: a word is a run
of a-z that starts a piece, i.e. is not preceded by anything but a space. Lower-casing the
whole line first is the same as lower-casing each piece, because no character lower-cases
to a space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of a-z at the start of a piece: preceded by nothing or by a space.
WORD_START_PATTERN = r"(?<![^ ])[a-z]+"
# The leading run of a-z of one piece.
LEADING_LETTERS_PATTERN = r"^[a-z]+"


def split_tokens(col: Column | str) -> Column:
    """Pieces of a line split at every U+0020, empty pieces kept (``''`` gives ``['']``)."""
    return F.split(_c(col), " ", -1)


def piece_count(col: Column | str) -> Column:
    """Number of pieces ``split_tokens`` yields: one more than the number of spaces; null for null."""
    c = _c(col)
    return (F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit(""))) + 1).cast("int")


def leading_letters(col: Column | str) -> Column:
    """The longest prefix made only of a-z, or ``''`` (no lower-casing)."""
    return F.regexp_extract(_c(col), LEADING_LETTERS_PATTERN, 0)


def line_words(col: Column | str) -> Column:
    """Array of the words of a line in order, by the word rule; empty for null lines."""
    c = F.coalesce(F.lower(_c(col)), F.lit(""))
    return F.regexp_extract_all(c, F.lit(WORD_START_PATTERN), 0)


def char_count(col: Column | str) -> Column:
    """Number of Unicode code points; null for null."""
    return F.length(_c(col)).cast("int")


def byte_count(col: Column | str) -> Column:
    """Length in UTF-8 bytes; null for null."""
    return F.octet_length(_c(col)).cast("int")


def is_blank(col: Column | str) -> Column:
    """True when the value is non-null and made only of white space (empty included)."""
    return F.regexp_like(_c(col), F.lit(r"^\s*$"))


def physical_lines(col: Column | str) -> Column:
    """Cut a text into lines at line feeds and carriage returns (each one ends a line)."""
    return F.split(_c(col), r"[\r\n]", -1)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
