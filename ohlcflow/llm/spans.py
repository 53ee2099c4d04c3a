"""Spans found in texts: arrays of ``start, kind, end``, with ``kind`` the number of a name in a list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,kind:int,end:int>>"


def span(start: int, kind: int, end: int) -> dict[str, int]:
    return {"start": start, "kind": kind, "end": end}


def apart(spans: list[dict[str, int]], taken: list[dict[str, int]]) -> list[dict[str, int]]:
    """Those of ``spans`` that overlap none of ``taken``.

    ``spans`` are in order and don't overlap each other, so one pass over both lists does.
    """
    taken, i, reach, free = sorted(taken, key=lambda s: s["start"]), 0, 0, []
    for s in spans:
        while i < len(taken) and taken[i]["start"] < s["end"]:
            reach = max(reach, taken[i]["end"])
            i += 1
        if reach <= s["start"]:
            free.append(s)
    return free


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column, names: list[str]) -> Column:
    """``kind:start:end`` of every span by start, then kind, comma-joined; ends are exclusive."""
    kinds = F.array(*map(F.lit, names))
    text = lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(spans), text), ",")
