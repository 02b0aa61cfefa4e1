"""A plain character-by-character CSV reader used as an independent check of the Spark
parser, plus the same load rules written directly in Python over small inputs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

NA = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}


class Unclosed(str):
    """A field whose opening quote is never closed."""


def split_records(text: str, skip_initial_space: bool = False) -> list[list[str] | None]:
    """Records of ``text``; ``None`` stands for a blank line."""
    out: list[list[str] | None] = []
    i, n = 0, len(text)
    while i < n:
        fields: list[str] = []
        raw_line_empty = True
        while True:
            if skip_initial_space:
                while i < n and text[i] in " \t":
                    i += 1
                    raw_line_empty = False
            # A quoted field runs to the next lone quote; what follows it up to the comma is kept.
            if i < n and text[i] == '"':
                j = i + 1
                buf = []
                closed = False
                while j < n:
                    if text[j] == '"':
                        if j + 1 < n and text[j + 1] == '"':
                            buf.append('"')
                            j += 2
                            continue
                        closed = True
                        j += 1
                        break
                    buf.append(text[j])
                    j += 1
                i, rest = _unquoted(text, j) if closed else (n, "")
                fields.append("".join(buf) + rest if closed else Unclosed("".join(buf)))
                raw_line_empty = False
            else:
                i, field = _unquoted(text, i)
                fields.append(field)
                raw_line_empty = raw_line_empty and field == ""
            if i < n and text[i] == ",":
                i += 1
                raw_line_empty = False
                continue
            break
        if i < n and text[i] == "\n":
            i += 1
        elif text.startswith("\r\n", i):
            i += 2
        out.append(None if (raw_line_empty and fields == [""]) else fields)
    return out


def _unquoted(text: str, i: int) -> tuple[int, str]:
    n = len(text)
    j = i
    while j < n and text[j] not in ",\n" and not text.startswith("\r\n", j):
        j += 1
    return j, text[i:j]


def parse_file(text: str):
    """(header or None, data records, blank line count)."""
    recs = split_records(text)
    blank = sum(1 for r in recs if r is None)
    kept = [r for r in recs if r is not None]
    if not kept:
        return None, [], blank
    return kept[0], kept[1:], blank


DEC = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\Z")


def typed(value: str | None, type_name: str):
    """(ok, typed value) under the load rules."""
    if value is None or type_name == "string":
        return True, value
    if type_name.startswith("decimal("):
        p, s = (int(x) for x in type_name[8:-1].split(","))
        if not DEC.match(value):
            return False, None
        with localcontext() as ctx:
            ctx.prec = 500
            try:
                d = Decimal(value).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
            except InvalidOperation:
                return False, None
            digits = len(str(abs(d).quantize(Decimal(1), rounding=ROUND_DOWN))) if abs(d) >= 1 else 0
        return (digits <= p - s), (d if digits <= p - s else None)
    if type_name == "date":
        d = _date(value)
        return d is not None, d
    if type_name == "timestamp_ntz":
        m = re.match(r"^(\S+)( (\d{2}):(\d{2}):(\d{2})(\.\d+)?)?\Z", value)
        if not m:
            return False, None
        d = _date(m.group(1))
        if d is None:
            return False, None
        if not m.group(2):
            return True, dt.datetime(d.year, d.month, d.day)
        try:
            frac = int((m.group(6) or ".0")[1:7].ljust(6, "0"))
            t = dt.datetime(d.year, d.month, d.day, int(m.group(3)), int(m.group(4)), int(m.group(5)), frac)
        except ValueError:
            return False, None
        return True, t
    raise ValueError(type_name)


def _date(value: str):
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})\Z", value)
    if m:
        y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
    else:
        m = re.match(r"^(\d{1,2})/(\d{1,2})/(\d{4})\Z", value)
        if not m:
            return None
        mo, d, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def load_files(files, tables):
    """Audit rows and table contents of a load, computed directly.

    ``files``: iterable of (file_id, drop_name, file_name, content); ``tables``: dict name ->
    (columns, types).
    """
    audit, contents = [], {t: [] for t in tables}
    for file_id, drop, name, content in files:
        if not name.lower().endswith(".csv") or name == "INFORMATION_SCHEMA.csv":
            continue
        table = name[:-4]
        header, records, _ = parse_file(content)
        known = table in tables
        missing, extra = [], []
        if known and header is not None:
            cols = tables[table][0]
            missing = [c for c in cols if c not in header]
            extra = []
            for h in header:
                if h not in cols and h not in extra:
                    extra.append(h)
        long_rows = header is not None and any(len(r) > len(header) for r in records)
        cut_off = any(isinstance(f, Unclosed) for r in [header or [], *records] for f in r)
        if content == "" or header is None or long_rows or cut_off:
            status = "unreadable"
        elif not known:
            status = "unknown_table"
        elif missing:
            status = "missing_columns"
        else:
            cols, types = tables[table]
            pos = [header.index(c) for c in cols]
            rows, bad = [], False
            for r in records:
                vals = [(r[p] if p < len(r) else None) for p in pos]
                vals = [None if (v is not None and v in NA) else v for v in vals]
                out = []
                for v, t in zip(vals, types):
                    ok, tv = typed(v, t)
                    bad = bad or not ok
                    out.append(tv)
                rows.append(tuple(out))
            status = "invalid_values" if bad else "loaded"
            if status == "loaded":
                contents[table].extend(rows)
        rows_read = 0 if status == "unreadable" else len(records)
        audit.append(
            (file_id, drop, name, table, status, tuple(missing), tuple(extra), rows_read,
             rows_read if status == "loaded" else 0)
        )
    return audit, contents
