"""The library's rules in plain Python, row by row, to compare its jobs with."""

import datetime as dt
import math
import re

import numpy as np

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"([+-]?)(nan|inf|infinity)", re.IGNORECASE)
DATE = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?"
)


def py_rate(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if DECIMAL.fullmatch(t):
        return float(t)
    m = SPECIAL.fullmatch(t)
    if m:
        if m.group(2).lower() == "nan":
            return float("nan")
        return -math.inf if m.group(1) == "-" else math.inf
    return None


def py_ts(text):
    if text is None:
        return None
    m = DATE.fullmatch(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        offset = dt.timedelta(0)
        if zone and zone != "Z":
            sign = -1 if zone[0] == "-" else 1
            digits = zone[1:].replace(":", "")
            offset = sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:] or 0))
        micros = int((frac or "")[:6].ljust(6, "0"))
        local = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), micros)
        return local - offset
    except ValueError:
        return None


def py_clean(rows):
    present = [r for r in rows if r[-1] is not None and r[-1].strip(" ") not in ("", "na")]
    out = []
    for r in set(tuple(r) for r in present):
        run_date, source_file, date, base, currency, rate = r
        value = py_rate(rate)
        if value is not None and (math.isnan(value) or value > 0):
            out.append((run_date, source_file, py_ts(date), base, currency, value))
    return out


def py_batches(docs):
    """What snapshot rows give the history: (run_date, date, base, currency, rate), with the UTC day and
    a 4-byte rate. A quote that one run holds twice counts once."""
    flat = [(d["run_date"], None, d["date"], d["base"], c, r) for d in docs for c, r in (d["rates"] or {}).items()]
    with np.errstate(over="ignore"):
        return [(run, ts and ts.date(), base, c, float(np.float32(rate))) for run, _, ts, base, c, rate in py_clean(flat)]


def replay(table, batches, keys=("date",)):
    """Apply batches one run date at a time, as the daily job does."""
    rows = [tuple(r) for r in table]
    for run in sorted({b[0] for b in batches}):
        batch = [b[1:] for b in batches if b[0] == run]
        if any(b[0] is None for b in batch):
            continue
        idx = [("date", "base", "currency", "rate").index(k) for k in keys]
        held = {tuple(b[i] for i in idx) for b in batch if all(b[i] is not None for i in idx)}
        rows = [r for r in rows if tuple(r[i] for i in idx) not in held] + batch
    return rows
