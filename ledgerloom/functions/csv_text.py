"""Splitting CSV text held in a string column, entirely with JVM regular expressions.

Dialect: records end at LF or CRLF outside quotes; fields split at commas.  A field that
starts with a double quote is quoted: it runs to the next lone quote, a doubled quote stands
for one quote, and commas, CR and LF inside are data.  Text between the closing quote and the
next comma or line end belongs to the field as it stands.  A quote that is never closed runs
to the end of the text; see :func:`has_open_quote`.  Anything else is unquoted text up to the
next comma or line end.  A lone CR outside quotes is data.

The patterns use possessive quantifiers only, so matching never backtracks and long
fields do not deepen the regex engine's stack.  ``skip_initial_space`` gives the catalog
dialect, where spaces and tabs right after a comma (or at the start of a record) are
skipped before a field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_OPENED = r'"[^"]*+(?:""[^"]*+)*+'
_QUOTED = rf'{_OPENED}(?:"{_UNQUOTED}|\z)'
_LEAD = r"[ \t]*+"
_WHOLE_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'
_PARTLY_QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?+(.*)\z'


def _field(skip_initial_space: bool) -> str:
    lead = _LEAD if skip_initial_space else ""
    return f"{lead}(?:{_QUOTED}|{_UNQUOTED})"


def _record_pattern(skip_initial_space: bool) -> str:
    # No match may start at the very end, so the empty piece after a final line ending
    # (or at the end of a text without one) is never produced.
    f = _field(skip_initial_space)
    return f"(?!\\z)({f}(?:,{f})*+)(?:\\r?\\n|\\z)"


def _field_pattern(skip_initial_space: bool) -> str:
    return "," + f"({_field(skip_initial_space)})"


def split_lines(content: Column, skip_initial_space: bool = False, with_ends: bool = False) -> Column:
    """Raw record texts of a CSV text, blank lines included as ''.

    ``with_ends`` keeps each one's line end, so that together they are the whole text.  The empty piece after the final line ending (or at the end of a text without one) is
    not a line and is dropped.
    """
    return F.regexp_extract_all(content, F.lit(_record_pattern(skip_initial_space)), 0 if with_ends else 1)


def unquote(field: Column, skip_initial_space: bool = False) -> Column:
    """Field text without its quotes, doubled quotes inside them made single."""
    f = F.regexp_replace(field, r"^[ \t]+", "") if skip_initial_space else field
    inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    begun = F.replace(F.regexp_extract(f, _PARTLY_QUOTED, 1), F.lit('""'), F.lit('"'))
    return (
        F.when(~f.startswith('"'), f)
        .when(f.rlike(_WHOLE_QUOTED), inner)
        .otherwise(F.concat(begun, F.regexp_extract(f, _PARTLY_QUOTED, 2)))
    )


def has_open_quote(record: Column) -> Column:
    """Whether a record's last field starts with a quote that is never closed.

    Only the last record of a text can have one; it means that the text was cut off.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_field_pattern(False)), 1)
    return F.coalesce(F.element_at(raw, -1).rlike(rf"^{_OPENED}\z"), F.lit(False))


def split_fields(record: Column, skip_initial_space: bool = False) -> Column:
    """Unquoted field texts of one record text, nothing trimmed (catalog dialect: leading
    spaces skipped)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_field_pattern(skip_initial_space)), 1)
    return F.transform(raw, lambda f: unquote(f, skip_initial_space))


def newline_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
