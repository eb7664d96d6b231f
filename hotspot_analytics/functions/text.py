"""Text column expressions: whitespace handling and log-grammar character classes.

Log lines are matched with Java regular expressions inside Spark. The grammar is
defined in terms of Unicode whitespace and word characters, so the classes below
spell those sets out explicitly instead of relying on Java's ASCII-only ``\\s``
and ``\\w``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, as Python's str.isspace() defines it: ASCII blanks and
# controls 0x09-0x0D, the separators 0x1C-0x1F, space, NEL, NBSP, OGHAM SPACE
# MARK, EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WS_BODY = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS = f"[{WS_BODY}]"
# The same set as literal characters, for btrim.
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
            + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")
NOT_WS = f"[^{WS_BODY}]"
NOT_WS_COMMA = f"[^{WS_BODY},]"
# A word character: a Unicode letter or number, or underscore.
WORD = r"[\p{L}\p{N}_]"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and CR included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WS_CHARS))


def is_blank(col: Column | str) -> Column:
    """True when the text is empty or whitespace only."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.rlike(f"{NOT_WS}")


def first_word(col: Column | str) -> Column:
    """Text before the first space, or the whole value when it has none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, " ", 1)


def like_escape(term: str) -> str:
    """Escape a user term for LIKE so only its ``%`` and ``_`` act as wildcards."""
    return term.replace("\\", "\\\\")


def base_name(col: Column | str) -> Column:
    """The part of a path after its last slash."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "/", -1)
