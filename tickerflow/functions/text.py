"""Text normalisation expressed as built-in Spark column functions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that Python's str.isspace() treats as whitespace: tab, line feed, vertical tab,
# form feed, carriage return, the four information separators, space, next line, no-break space,
# ogham space mark, en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE_RANGES = (
    (0x09, 0x0D),
    (0x1C, 0x1F),
    (0x20, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)


def _char_class(fmt: str) -> str:
    parts = []
    for lo, hi in WHITESPACE_RANGES:
        parts.append(fmt.format(lo) if lo == hi else fmt.format(lo) + "-" + fmt.format(hi))
    return "[" + "".join(parts) + "]"


# Java regex and RE2 (DuckDB) both accept this \x{...} syntax.
WHITESPACE_CLASS = _char_class("\\x{{{:X}}}")

# What lies between two tokens that are trimmed of all but letters and digits: a run of other characters
# that holds whitespace, or begins or ends the text.
_BETWEEN_TOKENS = (
    rf"(?![A-Za-z0-9])(?:[^\p{{L}}\p{{N}}{WHITESPACE_CLASS[1:-1]}]*+(?:{WHITESPACE_CLASS}[^\p{{L}}\p{{N}}]*+|\z)|^[^\p{{L}}\p{{N}}]++)"
)


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, keeping inner characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normalize_symbol(col: Column | str) -> Column:
    """Trimmed, upper-cased symbol; NULL stays NULL and an empty result becomes NULL."""
    s = F.upper(strip_unicode(col))
    return F.when(F.length(s) > 0, s)


def has_title(col: Column | str) -> Column:
    """True for a non-NULL title with at least one character (whitespace-only titles pass)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) > 0)


def tokens(col: Column | str) -> Column:
    """Split on Unicode whitespace, trim non-alphanumerics from each end, lower-case, drop empties.

    A NULL text gives an empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    # One pass over the text is much faster than one over each token.
    return F.array_remove(F.split(F.lower(F.regexp_replace(F.coalesce(c, F.lit("")), _BETWEEN_TOKENS, " ")), " "), "")


def nan_to_null(col: Column | str) -> Column:
    """Floating NaN becomes NULL so that it can never compare above a threshold."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))
