"""A plain-Python, line-at-a-time parser of landing CSV files, written
independently of the Spark job to cross-check it on small tables."""

from __future__ import annotations

import datetime as dt
import re

from meteoframe.schema import MEASURE_COLUMNS, NULL_TOKENS, OBSERVATION_COLUMNS

UNBALANCED = object()


def split_line(line: str):
    """Fields of one CSV line, or UNBALANCED when a quoted field is not closed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return UNBALANCED
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            k = line.find(",", j)
            rest = line[j:] if k < 0 else line[j:k]
            fields.append("".join(buf) + rest)
            if k < 0:
                return fields
            i = k + 1
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


def parse_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_measure(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return float(t)


def parse_files(lines):
    """lines: iterable of (file_id, line_no, line). Returns (rows, bad, date_failures)."""
    files = {}
    for fid, no, text in lines:
        files.setdefault(fid, []).append((no, text))
    rows, bad, date_fail = [], [], []
    for fid, content in files.items():
        content.sort()
        header = dict(content).get(1)
        if header is None:
            continue
        names = split_line(header)
        if names is UNBALANCED:
            names = []
        lower = [h.lower() for h in names]
        pos = {c: lower.index(c) for c in OBSERVATION_COLUMNS if c in lower}
        collide = any(lower.count(c) > 1 for c in OBSERVATION_COLUMNS)
        for no, text in content:
            if no == 1 or text == "":
                continue
            fields = split_line(text)
            if collide:
                bad.append((fid, no, text, "header_collision"))
                continue
            if fields is UNBALANCED:
                bad.append((fid, no, text, "unbalanced_quote"))
                continue
            if len(fields) != len(names):
                bad.append((fid, no, text, "field_count"))
                continue
            row = [fid, no]
            for c in OBSERVATION_COLUMNS:
                raw = fields[pos[c]] if c in pos else None
                val = None if raw is None or raw in NULL_TOKENS else raw
                if c == "date":
                    parsed = parse_date(val)
                    if val is not None and parsed is None:
                        date_fail.append((fid, no, raw))
                    row.append(parsed)
                elif c in MEASURE_COLUMNS:
                    row.append(parse_measure(val))
                else:
                    row.append(val)
            rows.append(tuple(row))
    return rows, bad, date_fail
