"""Staging member bytes as individual files, written by executors.

Each winning member is written to ``<root>/<staged_path>`` through a temporary name and then moved
into place, so a retried or speculative task leaves one complete file. Files go through
``pyarrow.fs``, which reaches local disks, HDFS and object stores by URI.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame


def _filesystem(root: str):
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    return pafs.LocalFileSystem(), root


class StagedFiles:
    """Files written under ``root``, each moved into place when it is complete."""

    def __init__(self, root: str):
        self._filesystem, base = _filesystem(root)
        self._base = base.rstrip("/")

    @contextmanager
    def open(self, path: str) -> Iterator[pa.NativeFile]:
        """A file to write; when an error ends the writing, no file is left."""
        final = f"{self._base}/{path}"
        folder = final.rsplit("/", 1)[0]
        self._filesystem.create_dir(folder, recursive=True)
        temporary = f"{folder}/.{uuid.uuid4().hex}.tmp"
        try:
            with self._filesystem.open_output_stream(temporary) as out:
                yield out
        except BaseException:
            self._filesystem.delete_file(temporary)
            raise
        self._filesystem.move(temporary, final)

    def remove(self, path: str) -> None:
        """Take back a file written earlier in the run; one that was never written is no error."""
        with suppress(FileNotFoundError):
            self._filesystem.delete_file(f"{self._base}/{path}")


def _writer(root: str, passthrough: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staged = StagedFiles(root)
        for batch in batches:
            sizes = []
            for path, content in zip(batch.column("staged_path").to_pylist(), batch.column("content")):
                data = content.as_py() or b""
                with staged.open(path) as out:
                    out.write(data)
                sizes.append(len(data))
            kept = batch.select(passthrough)
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sizes, pa.int64())], [*passthrough, "bytes_written"])
    return run


def stage_files(members: DataFrame, root: str) -> DataFrame:
    """Write ``content`` to ``<root>/<staged_path>``; returns the other columns plus ``bytes_written``.

    Lazy: files are written when the result is computed.
    """
    passthrough = [c for c in members.columns if c != "content"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in members.select(*passthrough).schema)
    return members.mapInArrow(_writer(root, passthrough), ddl + ", bytes_written bigint")


def unstage_files(paths: DataFrame, root: str) -> int:
    """Take back the staged files ``staged_path`` that this run wrote; returns how many were named."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staged = StagedFiles(root)
        for batch in batches:
            for path in batch.column("staged_path").to_pylist():
                staged.remove(path)
            yield batch.select(["staged_path"])

    return paths.select("staged_path").mapInArrow(run, "staged_path string").count()
