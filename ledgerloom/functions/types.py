"""The catalog's type system, as column expressions.

A declared type is lower-cased and trimmed, then the first matching rule wins:

1. starts with ``numeric`` and contains ``numeric(p,s)`` (spaces only around the comma)
   -> ``decimal(p,s)``
2. any other type starting with ``numeric`` -> ``decimal(38,6)``
3. contains ``varchar`` or ``text`` -> ``string``
4. contains ``date`` (so ``datetime`` too) -> ``date``
5. contains ``timestamp`` (so ``timestamptz`` too) -> ``timestamp_ntz``
6. anything else, NULL included -> ``string``

Field texts are typed strictly: only the spellings below are accepted, and a value that
fails makes its whole file invalid.

* decimal(p,s): optional sign, digits with an optional point, optional exponent; rounded
  half away from zero to ``s`` places; at most ``p - s`` integer digits.
* date: ``YYYY-MM-DD`` or ``M/D/YYYY`` naming a real day.
* timestamp_ntz: such a date, optionally followed by a space and ``HH:MM:SS[.fraction]``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resolved spelling of the unbounded ``numeric`` type.
DEFAULT_DECIMAL = "decimal(38,6)"
MAX_PRECISION = 38

# Value patterns end in \z, since $ would also match before a final line break.
NUMERIC_PS = r"numeric\((\d+)\s*,\s*(\d+)\)"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
US_DATE_TEXT = r"^\d{1,2}/\d{1,2}/\d{4}\z"
TIMESTAMP_TEXT = r"^(\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4})( (\d{2}:\d{2}:\d{2}(\.\d+)?))?\z"


def normalized_type(data_type: Column) -> Column:
    """Declared type lower-cased, white space trimmed on both sides, '' for NULL."""
    return F.lower(F.regexp_replace(F.coalesce(data_type, F.lit("")), r"^\s+|\s+$", ""))


def resolve_type(data_type: Column) -> Column:
    """The stored type of a declared type, by the six ordered rules."""
    t = normalized_type(data_type)
    p = F.regexp_extract(t, NUMERIC_PS, 1)
    s = F.regexp_extract(t, NUMERIC_PS, 2)
    bounded = F.concat(
        F.lit("decimal("), p.cast("decimal(38,0)").cast("string"), F.lit(","),
        s.cast("decimal(38,0)").cast("string"), F.lit(")"),
    )
    return (
        F.when(t.startswith("numeric") & t.rlike(NUMERIC_PS), bounded)
        .when(t.startswith("numeric"), F.lit(DEFAULT_DECIMAL))
        .when(t.contains("varchar") | t.contains("text"), F.lit("string"))
        .when(t.contains("date"), F.lit("date"))
        .when(t.contains("timestamp"), F.lit("timestamp_ntz"))
        .otherwise(F.lit("string"))
    )


def declared_precision_scale(data_type: Column) -> tuple[Column, Column]:
    """``(p, s)`` of a rule-1 type as decimals (NULL when rule 1 does not apply)."""
    t = normalized_type(data_type)
    applies = t.startswith("numeric") & t.rlike(NUMERIC_PS)
    p = F.when(applies, F.regexp_extract(t, NUMERIC_PS, 1).cast("decimal(38,0)"))
    s = F.when(applies, F.regexp_extract(t, NUMERIC_PS, 2).cast("decimal(38,0)"))
    return p, s


def parse_date(text: Column, extra_formats: tuple[str, ...] = ()) -> Column:
    """A date written ``YYYY-MM-DD`` or ``M/D/YYYY``; NULL when it names no real day.

    ``extra_formats`` adds Spark datetime patterns (for example ``"dd.MM.yyyy"``), tried in
    order after the two standard spellings.
    """
    parsed = (
        F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(US_DATE_TEXT), F.try_to_date(text, "M/d/yyyy"))
    )
    if not extra_formats:
        return parsed
    return F.coalesce(parsed, *[F.try_to_date(text, f) for f in extra_formats])


def parse_timestamp(text: Column) -> Column:
    """A local date-time: a date as in :func:`parse_date`, optionally `` HH:MM:SS[.f]``."""
    day = parse_date(F.regexp_extract(text, TIMESTAMP_TEXT, 1))
    clock = F.regexp_extract(text, TIMESTAMP_TEXT, 3)
    iso = F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock)
    )
    return F.when(text.rlike(TIMESTAMP_TEXT) & day.isNotNull(), iso.try_cast("timestamp_ntz"))


def parse_decimal(text: Column, type_name: str) -> Column:
    """A decimal text rounded half away from zero; NULL when malformed or too large."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(type_name))


_DECIMAL_TYPE = re.compile(r"^decimal\((\d+),(\d+)\)$")


def parse_value(text: Column, type_name: str, date_formats: tuple[str, ...] = ()) -> Column:
    """Typed value of a field text for a resolved type name; NULL when it does not parse."""
    if type_name == "string":
        return text
    if type_name == "date":
        return parse_date(text, date_formats)
    if type_name == "timestamp_ntz":
        return parse_timestamp(text)
    if _DECIMAL_TYPE.match(type_name):
        return parse_decimal(text, type_name)
    raise ValueError(f"unsupported resolved type {type_name!r}")


def value_fails(
    text: Column, type_col: Column, type_names: list[str], date_formats: tuple[str, ...] = ()
) -> Column:
    """True when a non-NULL field text fails its column's resolved type.

    ``type_col`` holds the resolved type name per row; ``type_names`` lists every name it
    can take, so each branch uses a static cast.
    """
    cond = None
    for name in sorted(set(type_names)):
        if name == "string":
            continue
        check = parse_value(text, name, date_formats).isNull()
        branch = (type_col == F.lit(name)) & check
        cond = branch if cond is None else (cond | branch)
    failing = F.lit(False) if cond is None else cond
    return text.isNotNull() & F.coalesce(failing, F.lit(False))


def is_valid_resolved_type(type_name: str) -> bool:
    m = _DECIMAL_TYPE.match(type_name)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        return 0 < p <= MAX_PRECISION and s <= p
    return type_name in ("string", "date", "timestamp_ntz")
