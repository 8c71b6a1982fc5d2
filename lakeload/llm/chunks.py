"""Encode texts with the tokenizers library through the distinct chunks they are made of.

Tokens never cross the white space between words, so a text's ids are those of its words in order.
A corpus repeats its words, and each one is encoded once per Python worker while it is remembered. A
worker that encodes nothing for a while forgets its encoders, so that later stages have the memory.
"""

from __future__ import annotations

import ctypes
import os
import threading
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of distinct chunks, with their ids, that a worker remembers. The half that went unused the longest
# is forgotten when they become more.
REMEMBERED = 160 << 20
# What a chunk takes beside its text and ids.
_ENTRY = 150
# Seconds without work after which a worker forgets its encoders.
IDLE = 5.0
# Chunks encoded at once, which bounds the encodings alive at once.
CALL = 5_000


class ChunkEncoder:
    """Maps lists of chunks to uint32 ids, given a function that encodes distinct chunks."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remembered: int = REMEMBERED):
        self._encode, self._remembered = encode, remembered
        self._ids: dict = {}
        self._older: dict = {}
        self._size = 0

    def look_up(self, chunks: list) -> list[bytes]:
        """The ids of each of the distinct ``chunks``, as the bytes of uint32 values."""
        _stay_awake()
        if self._size > self._remembered // 2:
            self._ids, self._older, self._size = {}, self._ids, 0
        known, older = self._ids, self._older
        found = [*map(known.get, chunks)]
        missing = []
        for k in [k for k, ids in enumerate(found) if ids is None]:
            chunk = chunks[k]
            ids = older.get(chunk)
            if ids is None:
                missing.append(k)
            else:
                found[k] = known[chunk] = ids
                self._size += len(chunk) + len(ids) + _ENTRY
        for at in range(0, len(missing), CALL):
            part = missing[at:at + CALL]
            for k, ids in zip(part, self._encode([chunks[k] for k in part])):
                chunk = chunks[k]
                found[k] = known[chunk] = array("I", ids).tobytes()
                self._size += len(chunk) + 4 * len(ids) + _ENTRY
        return found

    def ids(self, texts: list[list]) -> list[np.ndarray]:
        """Ids of each text, given as its chunks."""
        distinct = list(set().union(*texts))
        known = dict(zip(distinct, self.look_up(distinct)))
        return [np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.uint32) for chunks in texts]


_encoders: dict[tuple, object] = {}
_alarm: list[threading.Timer] = []


def _return_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run`` for ``mapInArrow``, after which the worker gives back the memory that the task has freed."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        _return_memory()
    return whole


def _forget() -> None:
    _encoders.clear()
    _return_memory()


def _stay_awake() -> None:
    """Put off the moment at which the encoders are forgotten."""
    while _alarm:
        _alarm.pop().cancel()
    if _encoders:
        _alarm.append(threading.Timer(IDLE, _forget))
        _alarm[0].daemon = True
        _alarm[0].start()


def encoder(key: tuple, make: Callable[[], object]) -> object:
    """The worker's encoder for ``key``, made on first use and kept while tasks follow each other."""
    found = _encoders.get(key)
    if found is None:
        _return_memory()
        found = _encoders[key] = make()
    _stay_awake()
    return found


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
