"""The member line and field rules, written with Python's csv module."""

from __future__ import annotations

import csv
import re


def brute_rows(text: str, delimiter: str, n_cols: int) -> list[tuple[int, list]]:
    """``(row_no, fields)`` of a member: header skipped, a final empty line dropped, fields bound
    by position to ``n_cols`` values, empty fields as None."""
    lines = re.split(r"\r?\n", text)
    if text == "" or text.endswith("\n"):
        lines = lines[:-1]
    rows = []
    for row_no, line in enumerate(lines[1:], start=1):
        values = next(csv.reader([line], delimiter=delimiter, quotechar='"', doublequote=True)) if line else []
        values = [v if v != "" else None for v in values][:n_cols]
        rows.append((row_no, values + [None] * (n_cols - len(values))))
    return rows
