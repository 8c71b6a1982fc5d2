"""Bag union by column name that tolerates empty inputs of another shape."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_non_empty(frames: Sequence[DataFrame]) -> DataFrame:
    """Union ``frames`` by name after dropping empty ones; all empty returns the first unchanged.

    Emptiness is probed (one ``isEmpty`` job per frame) only when the frames' columns differ;
    frames of one shape are unioned directly, since an empty frame adds nothing to the bag.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("no frames to union")
    shapes = {tuple(sorted(f.columns)) for f in frames}
    kept = frames if len(shapes) == 1 else [f for f in frames if not f.isEmpty()]
    if not kept:
        return frames[0]
    return reduce(lambda a, b: a.unionByName(b), kept)
