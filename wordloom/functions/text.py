"""Column expressions that split and clean text, evaluated inside the JVM.

Two tokenizers exist because the counting jobs and the pair jobs see text differently:

* plain tokens: maximal runs of characters other than space, tab, LF, CR and form feed.
  Vertical tab, no-break space and punctuation belong to tokens; nothing is folded or
  normalised.
* slots: the line split at runs of ASCII whitespace (space, tab, LF, vertical tab, form feed,
  CR). A leading run yields an empty first slot, trailing runs yield none. Each slot is then
  cleaned by deleting every character outside ``A-Za-z0-9_``; emptied slots stay in place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of plain tokens: space, tab, LF, CR, form feed (vertical tab is not one).
PLAIN_SEPARATORS = "[ \\t\\n\\r\\f]+"
# Separators of slots: space, tab, LF, vertical tab, form feed, CR.
SLOT_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"
# Characters deleted from a slot: everything that is not an ASCII word character.
NON_WORD = "[^A-Za-z0-9_]"


def plain_tokens(line: Column) -> Column:
    """Array of plain tokens of ``line`` in order; empty for blank lines, null for null."""
    return F.filter(F.split(line, PLAIN_SEPARATORS), lambda t: t != F.lit(""))


def slots(line: Column) -> Column:
    """Array of raw slots: split at whitespace runs after removing a trailing run."""
    trimmed = F.regexp_replace(line, SLOT_SEPARATORS + "\\z", "")
    return F.split(trimmed, SLOT_SEPARATORS)


def clean_slots(line: Column) -> Column:
    """Cleaned slots of a line, or null when the line has fewer than two slots."""
    raw = slots(line)
    return F.when(F.size(raw) >= 2, F.transform(raw, lambda s: F.regexp_replace(s, NON_WORD, "")))


def line_terminator_split(text: Column) -> Column:
    """Split a multi-line text into lines at CRLF, CR or LF."""
    return F.split(text, "\\r\\n|\\r|\\n")
