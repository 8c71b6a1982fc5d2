"""Words of a text: maximal runs of anything but ASCII white space."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text. ``bytes.split`` cuts at exactly the six ASCII space characters."""
    return text.split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
