"""A brute-force Python model of expansion, routing, parsing and snapshot choice over the
deployment tables, read with pyarrow (no Spark), for comparing with the Spark jobs."""

from __future__ import annotations

import datetime as dt
import os
import re
from functools import cached_property

import pyarrow.parquet as pq

from tests.delimited_model import brute_rows
from tests.zips import brute_expand


def _rows(base: str, name: str, columns=None) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet"), columns=columns).to_pylist()


def real_date(text: str) -> dt.date | None:
    if not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


class Model:
    def __init__(self, base: str):
        self.base = base

    @cached_property
    def feeds(self) -> list[dict]:
        return _rows(self.base, "feed_specs")

    @cached_property
    def specs(self) -> dict[str, dict]:
        return {s["member_name"]: s for s in _rows(self.base, "table_specs")}

    def feed_of(self, path: str) -> dict | None:
        segs = path.split("/")
        if len(segs) < 3:
            return None
        for f in self.feeds:
            if f["active"] and segs[0] == f["database"] and segs[1] == f["table_prefix"]:
                return f
        return None

    @cached_property
    def archives(self) -> list[tuple[str, bytes]]:
        return [(r["path"], r["content"]) for r in _rows(self.base, "archive_files", ["path", "content"])]

    @cached_property
    def feed_archives(self) -> list[tuple[str, dict, str, list]]:
        """``(path, feed, status, entries)`` for archives under an active feed."""
        out = []
        for path, content in self.archives:
            feed = self.feed_of(path)
            if feed is not None:
                status, entries = brute_expand(content)
                out.append((path, feed, status, entries))
        return out

    def route(self, member_name: str) -> dict | None:
        if real_date(member_name[:8]) is None:
            return None
        rest = member_name[8:]
        if not rest.endswith(".csv"):
            return None
        return self.specs.get(rest[: -len(".csv")])

    @cached_property
    def routed(self) -> list[dict]:
        out = []
        for path, feed, _, entries in self.feed_archives:
            for entry_no, _, member, _, data in entries:
                spec = self.route(member)
                if spec is not None:
                    rows = brute_rows(data.decode("utf-8", errors="replace"), feed["delimiter"],
                                      len(spec["column_names"]))
                    out.append(dict(archive_path=path, entry_no=entry_no, feed=feed, member_name=member,
                                    spec=spec, rows=rows))
        return out

    def partition_value(self, m: dict) -> str:
        audit = {"source": m["feed"]["source_system"], "datahub_ds": m["member_name"][:8],
                 "business_date": f"{m['member_name'][:4]}-{m['member_name'][4:6]}-{m['member_name'][6:8]}"}
        return "/".join(f"{c}={audit[c]}" for c in m["spec"]["partition_cols"])

    def latest(self, by_business_date: bool = False) -> dict[tuple[str, str], tuple[str, int, int]]:
        best: dict = {}
        for m in self.routed:
            if not m["rows"]:
                continue
            key = (m["spec"]["target_table"], self.partition_value(m))
            rank = ((m["member_name"][:8],) if by_business_date else ()) + (m["archive_path"], m["entry_no"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, (m["archive_path"], m["entry_no"], len(m["rows"])))
        return {k: v[1] for k, v in best.items()}
