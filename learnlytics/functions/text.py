"""Column expressions for cleaning and tokenising free text.

All of them are built-in Spark (JVM) expressions evaluated on the executors;
no Python runs per row. Jobs that need one row per token explode the raw
split and filter afterwards, which keeps the per-token tests in generated
code rather than in array lambdas.

Two notions of white space appear, on purpose:

* *control-or-space* -- every character up to U+0020 (tab, CR, LF, NUL, space,
  ...). Stripping and blank tests use it, matching how line-oriented tools trim.
* *regex white space* -- ``\\s`` of Java regular expressions: space, tab, LF,
  vertical tab, form feed and CR. Word cleaning keeps these characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTROL_OR_SPACE = "".join(chr(c) for c in range(0x21))
_ANY_VISIBLE = r"[^\x00-\x20]"
_NOT_LETTER_OR_SPACE = r"[^a-zA-Z\s]"


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (CR included).

    A character-set trim, not a regular expression.
    """
    return F.btrim(col, F.lit(_CONTROL_OR_SPACE))


def is_blank(col: Column) -> Column:
    """True when the text is empty or holds only characters up to U+0020."""
    return ~col.rlike(_ANY_VISIBLE)


def letters_lower(col: Column) -> Column:
    """Delete every character that is not an ASCII letter or white space, then lower-case.

    Characters are deleted, not replaced: ``don't`` gives ``dont``,
    ``spring-boot`` gives ``springboot`` and ``café`` gives ``caf``.
    """
    return F.lower(F.regexp_replace(col, _NOT_LETTER_OR_SPACE, ""))


def has_non_space(col: Column) -> Column:
    """True when the text holds at least one character outside regex white space."""
    return col.rlike(r"\S")


def raw_word_pieces(col: Column) -> Column:
    """The space-split pieces of a cleaned line, blanks included (explode, then filter)."""
    return F.split(letters_lower(col), " ")
