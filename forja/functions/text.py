"""Text cleaning as Column expressions.

Everything here is a built-in regular-expression or string expression, so it runs in
the JVM inside whole-stage code generation and never ships text to Python.

Spark's regular expressions are Java's. Java's plain ``\\s`` misses the no-break
space and other Unicode spaces, so white space is the Unicode class defined below.
Steps that delete something first check, with a plain substring test, that the text
can match at all, so most rows skip the regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for text cleaning: the Unicode White_Space characters (Java's \s under
# the UNICODE_CHARACTER_CLASS flag) plus the information separators U+001C-U+001F,
# i.e. exactly the characters for which str.isspace() is true. The flag is scoped to
# the class, so the patterns that embed it keep their other semantics. The built-in
# property is several times faster in Java than an explicit list of code points.
WS = "(?U:[\\s\\x1C-\\x1F])"
NOT_WS = "(?U:[^\\s\\x1C-\\x1F])"

# The ASCII white space characters: tab, line feed, vertical tab, form feed,
# carriage return and space.
ASCII_WHITE_SPACE_CLASS = "[\\t\\n\\x0B\\f\\r ]"


def java_literal(text: str) -> str:
    """Escape ``text`` so a Java pattern matches it literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def _when_contains(text: Column, needle: str, rewritten: Column) -> Column:
    """``rewritten`` where ``text`` contains ``needle``, else ``text`` unchanged."""
    return F.when(text.contains(needle), rewritten).otherwise(text)


def collapse_spaces(text: Column) -> Column:
    """Each run of ASCII white space becomes one space. Ends are not trimmed."""
    return F.regexp_replace(text, ASCII_WHITE_SPACE_CLASS + "+", " ")


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode white space plus U+001C-U+001F).

    The trailing match may only start at the beginning of a run, so a long run inside
    the text is scanned once rather than once per position.
    """
    return F.regexp_replace(text, f"\\A{WS}+|(?<!{WS}){WS}+\\z", "")


def flatten_newlines(text: Column) -> Column:
    """Every line feed becomes a space, then the ends are stripped; runs stay."""
    return strip_white_space(F.translate(text, "\n", " "))


def strip_emails(text: Column) -> Column:
    """Delete each non-white-space run that holds an '@' with a character on each side.

    The look-behind anchors matches at the start of a run: a run is either deleted
    whole or left whole, and it is scanned once.
    """
    return _when_contains(text, "@", F.regexp_replace(text, f"(?<!{NOT_WS}){NOT_WS}+@{NOT_WS}+", ""))


def strip_labelled_ips(text: Column) -> Column:
    """Delete 'IP:' (case-sensitive), optional white space and a dotted quad of digit runs."""
    digits = "\\p{Nd}+"
    return _when_contains(text, "IP:", F.regexp_replace(
        text, f"IP:{WS}*{digits}\\.{digits}\\.{digits}\\.{digits}", ""))


def strip_marker_to_eol(text: Column, marker: str) -> Column:
    """Delete from the first ``marker`` on a line up to, not including, the line feed.

    ``(?d)`` makes the line feed the only line terminator, so a carriage return
    before it goes with the deleted text.
    """
    return _when_contains(text, marker, F.regexp_replace(text, f"(?d){java_literal(marker)}.*", ""))


def collapse_dots(text: Column) -> Column:
    """Every run of two or more full stops becomes one."""
    return _when_contains(text, "..", F.regexp_replace(text, "\\.{2,}", "."))


def normalize_white_space(text: Column) -> Column:
    """Every white-space run becomes one space, then both ends are stripped."""
    return F.trim(F.regexp_replace(text, f"{WS}+", " "))


def clean_for_speech(text: Column, marker: str) -> Column:
    """The five cleaning steps in their required order.

    The marker step must come before white space is collapsed: afterwards there are
    no line feeds left and it would delete the rest of the document.
    """
    cleaned = strip_emails(text)
    cleaned = strip_labelled_ips(cleaned)
    cleaned = strip_marker_to_eol(cleaned, marker)
    cleaned = collapse_dots(cleaned)
    return normalize_white_space(cleaned)


def fixed_width_pieces(text: Column, width: int) -> Column:
    """Array of consecutive ``width``-code-point pieces; the last may be shorter.

    Java's ``.`` consumes a whole code point, so surrogate pairs are never split.
    Empty text gives an empty array and NULL gives NULL.
    """
    if width < 1:
        raise ValueError("width must be positive")
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{width}}}"), 0)
