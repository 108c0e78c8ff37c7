"""A plain-Python statement of the loader's rules, row by row, for comparison in tests."""

import csv
import datetime as dt
import re

from crewscore import schemas
from crewscore.loading.extracts import CALL_FORMAT, STAFF_FORMAT

INT_RE = re.compile(r"^\s*[+-]?\d+\s*$")
DEC_RE = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$")
LIMITS = {"IntegerType()": 2**31, "LongType()": 2**63}


def convert(text, data_type):
    kind = repr(data_type)
    if text is None:
        return None
    if kind == "StringType()":
        return text
    if kind in LIMITS:
        if not INT_RE.match(text):
            return None
        value = int(text.strip())
        return value if -LIMITS[kind] <= value < LIMITS[kind] else None
    if kind == "DoubleType()":
        return float(text) if DEC_RE.match(text) and abs(float(text)) < float("inf") else None
    try:
        if kind == "DateType()":
            return dt.date.fromisoformat(text) if DATE_RE.match(text) else None
        if kind == "TimestampNTZType()":
            return dt.datetime.fromisoformat(text[:26]) if TS_RE.match(text) else None
    except ValueError:
        return None
    raise TypeError(kind)


def check(row, fmt, roster):
    fields = next(csv.reader([row["line"]]))
    fields = [f if f != "" else None for f in fields]
    if len(fields) != len(fmt.header):
        return None, ["malformed"]
    raw = dict(zip(fmt.header, fields))
    types = schemas.field_types(fmt.schema)
    typed, errors = {}, []
    for c in fmt.columns:
        typed[c] = convert(raw[c], types[c])
        if c in fmt.required and raw[c] is None:
            errors.append(f"missing:{c}")
        if repr(types[c]) != "StringType()" and raw[c] is not None and typed[c] is None:
            errors.append(f"bad_value:{c}")
        if c in fmt.max_length and raw[c] is not None and len(raw[c].rstrip(" ")) > fmt.max_length[c]:
            errors.append(f"too_long:{c}")
        if roster is not None and c in fmt.seat_columns and typed[c] is not None and typed[c] not in roster:
            errors.append(f"unknown_medic:{c}")
    return typed, sorted(errors)


def load(lines, fmt, stored_keys, roster=None):
    """Returns (accepted rows by key, quarantine {line key: errors}, status per line key)."""
    data = sorted((r for r in lines if r["line_no"] > 1),
                  key=lambda r: (r["arrived_at"], r["file_name"], r["line_no"]))
    accepted, quarantine, status = {}, {}, {}
    for r in data:
        lk = (r["file_name"], r["arrived_at"], r["line_no"])
        typed, errors = check(r, fmt, roster)
        if errors:
            quarantine[lk], status[lk] = errors, "quarantined"
        elif typed[fmt.key] in stored_keys:
            status[lk] = "skipped"
        elif typed[fmt.key] not in accepted:
            accepted[typed[fmt.key]], status[lk] = typed, "accepted"
        elif accepted[typed[fmt.key]] == typed:
            status[lk] = "skipped"
        else:
            quarantine[lk], status[lk] = ["conflict"], "quarantined"
    return accepted, quarantine, status


STAFF = STAFF_FORMAT
CALLS = CALL_FORMAT


def load_whole_files(lines, fmt, stored_keys, roster=None):
    """Each file wholly or not at all: (new rows by key, report {delivery: (loaded, appended, bad, errors)})."""
    files, new, report = {}, {}, {}
    for r in sorted(lines, key=lambda r: (r["arrived_at"], r["file_name"], r["line_no"])):
        files.setdefault((r["file_name"], r["arrived_at"]), []).extend([r] if r["line_no"] > 1 else [])
    for delivery, rows in files.items():
        first, bad = {}, []
        for r in rows:
            typed, errors = check(r, fmt, roster)
            if not errors and first.setdefault(typed[fmt.key], typed) != typed:
                errors = ["conflict"]
            bad += [errors] if errors else []
        added = {} if bad else {k: v for k, v in first.items() if k not in stored_keys and k not in new}
        new.update(added)
        report[delivery] = (not bad, len(added), len(bad), sorted({e for errors in bad for e in errors}))
    return new, report


def retry(waiting, stored, fmt, roster):
    """Accepted rows by key, and what stays in quarantine, after judging waiting lines again."""
    accepted, stays = {}, {}
    for r in sorted(waiting, key=lambda r: (r["arrived_at"], r["file_name"], r["line_no"])):
        typed, errors = check(r, fmt, roster)
        if not errors:
            known = stored.get(typed[fmt.key]) or accepted.setdefault(typed[fmt.key], typed)
            errors = [] if known == typed else ["conflict"]
        if errors:
            stays[r["file_name"], r["arrived_at"], r["line_no"]] = errors
    return accepted, stays
