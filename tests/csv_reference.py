"""A plain-Python statement of the CSV export rules, used to check the Spark ingest."""

from __future__ import annotations

import csv
import re

TARGETS = ["Time"] + [f"V{j}" for j in range(1, 29)] + ["Amount", "Class"]
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _clean(line: str) -> str:
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def _fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def classify(rows):
    """rows: (file_name, line_no, line). Returns (valid rows, quarantined (file, line_no))."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    valid, bad = [], []
    for f, lines in files.items():
        header = None
        for n, line in lines:
            if n == 1:
                header = _clean(line)
        names = _fields(header) if header is not None else []
        for n, line in lines:
            text = _clean(line)
            if n <= 1 or text == "" or text == header:
                continue
            if header is None or "Amount" not in names or "Class" not in names:
                bad.append((f, n))
                continue
            quoted_free = re.sub(r'"[^"]*"', "", text)
            if quoted_free.count(",") + 1 != len(names):
                bad.append((f, n))
                continue
            vals = _fields(text)
            if len(vals) != len(names):
                bad.append((f, n))
                continue
            ci = names.index("Class")
            ok = all(v == "" or v == "NaN" or DECIMAL.match(v) for i, v in enumerate(vals) if i != ci)
            if not ok or vals[ci] not in ("0", "1"):
                bad.append((f, n))
                continue
            rec = {"file_name": f, "line_no": n}
            for t in TARGETS:
                raw = vals[names.index(t)] if t in names else ""
                if t == "Class":
                    rec[t] = int(raw)
                else:
                    rec[t] = None if raw in ("", "NaN") else float(raw)
            valid.append(rec)
    return valid, bad
