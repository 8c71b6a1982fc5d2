"""ZIP archives expanded on executors.

Spark has no ZIP codec, so archives are opened with the standard ``zipfile`` module inside
``mapInArrow``. There are two ways to read them:

* :func:`zip_expand` and :func:`expand_with_health` read whole archives, one task each. An archive
  counts as readable only when its central directory parses and every file entry decompresses with a
  correct CRC. Its rows are held back until then, so a bad archive yields nothing; rows beyond the size
  of an output batch are let go once the rest of the archive has been checked.
* :func:`list_entries` reads central directories alone. :func:`read_entries` then reads chosen entries,
  each once, so one large archive occupies many tasks. A damaged entry shows only while it is read:
  it gives a row that says so, and readers leave out the archive (:func:`undamaged`).

Archive bytes come either from a ``content`` column (Spark's ``binaryFile`` source, limited to
2 GB per file) or, with ``root``, are opened on the executor from storage by path through
``pyarrow.fs`` with seekable reads, so an archive is never held whole in memory.

Members are emitted whole (one row per member, for listings and audits) or, with
``chunk_bytes``, as line-aligned chunks: every chunk but the last ends with a line feed, carries
the 1-based number of its first line, and is at most ``chunk_bytes`` long unless a single line
is longer. Chunks let one large member be parsed by many tasks and keep every row far below
Spark's 2 GB value limit. UTF-8 never uses the line-feed byte inside a character, so each chunk
decodes on its own.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
# Uncompressed bytes of an archive that one task reads; a larger entry has a task of its own.
UNIT_BYTES = 128 << 20

_READ = 1 << 20
_FLUSH_BYTES = 32 << 20

_BASE_FIELDS = [pa.field("archive_path", pa.string()), pa.field("entry_no", pa.int32()),
                pa.field("entry_name", pa.string()), pa.field("member_name", pa.string()),
                pa.field("member_size", pa.int64())]
_CHUNK_FIELDS = [pa.field("chunk_no", pa.int32()), pa.field("first_line", pa.int64())]
_HEALTH_FIELDS = [pa.field("status", pa.string()), pa.field("n_files", pa.int32()), pa.field("n_dirs", pa.int32())]


class StorageError(Exception):
    """Reading an archive from storage failed; the archive itself may be fine."""


# Damaged structure or data, unsupported compression, encryption, and seeks to before the start.
_BAD_ARCHIVE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, NotImplementedError, RuntimeError,
                ValueError, struct.error, OSError)


def _open(source) -> tuple[zipfile.ZipFile | None, list[zipfile.ZipInfo]]:
    """The archive and its entries, or (None, []) when its central directory is unreadable.

    ``source`` is the archive's bytes or a seekable binary file. Only what the ZIP format can get
    wrong counts as unreadable; a storage error passes, so that the task is tried again.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(source) if isinstance(source, (bytes, bytearray)) else source)
        return archive, archive.infolist()
    except _BAD_ARCHIVE:
        return None, []


def _check(archive: zipfile.ZipFile, infos: Sequence[zipfile.ZipInfo]) -> None:
    """Decompress entries without keeping them; a damaged one raises."""
    for info in infos:
        with archive.open(info) as member:
            while member.read(_READ):
                pass


def line_chunks(stream, chunk_bytes: int) -> Iterator[tuple[int, int, bytes]]:
    """``(chunk_no, first_line, data)`` of a binary stream cut after line feeds.

    An empty stream gives one empty chunk, so every member has at least one chunk row.
    """
    chunk_no, line, pending = 0, 1, b""
    while True:
        block = stream.read(chunk_bytes)
        if block:
            pending += block
        cut = pending.rfind(b"\n") + 1 if block else len(pending)
        if (block and cut and len(pending) >= chunk_bytes) or (not block and (pending or chunk_no == 0)):
            data, pending = pending[:cut], pending[cut:]
            yield chunk_no, line, data
            chunk_no += 1
            line += data.count(b"\n")
        if not block:
            return


def _member_arrow(with_content: bool, with_health: bool, chunked: bool) -> pa.Schema:
    fields = list(_BASE_FIELDS) + (_CHUNK_FIELDS if chunked else [])
    if with_content:
        fields.append(pa.field("content", pa.binary()))
    if with_health:
        fields += _HEALTH_FIELDS
    return pa.schema(fields)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int32(): "int", pa.int64(): "bigint", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


class _SeekableFile:
    """A ``pyarrow`` input file as ``zipfile`` expects it: a seek before the start raises OSError,
    and trouble with the storage a :class:`StorageError`."""

    def __init__(self, handle):
        self._handle, self._size = handle, handle.size()

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = 0) -> int:
        start = {0: 0, 1: self._handle.tell(), 2: self._size}[whence]
        if start + offset < 0:
            raise OSError("seek before the start")
        return self._handle.seek(start + offset)

    def tell(self) -> int:
        return self._handle.tell()

    def read(self, n: int = -1) -> bytes:
        try:
            return self._handle.read() if n is None or n < 0 else self._handle.read(n)
        except (OSError, pa.ArrowException) as exc:
            raise StorageError(str(exc)) from exc

    def close(self) -> None:
        self._handle.close()


def _storage(root: str):
    from lakeload.sinks.staging import _filesystem
    filesystem, base = _filesystem(root)
    return filesystem, base.rstrip("/")


class _Output:
    """Rows collected into record batches of bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.size = schema, 0
        self._columns: dict[str, list] = {name: [] for name in schema.names}

    def add(self, row: dict) -> None:
        for name, column in self._columns.items():
            column.append(row.get(name))
        self.size += len(row.get("content") or b"") + 64

    def take(self) -> pa.RecordBatch:
        out = pa.RecordBatch.from_pydict(self._columns, schema=self.schema)
        self.__init__(self.schema)
        return out


def _sources(batches: Iterator[pa.RecordBatch], root: str | None) -> Iterator[tuple[dict, object]]:
    """Each archive row without its content, and its bytes or open file (None when it is missing)."""
    storage = _storage(root) if root is not None else None
    for batch in batches:
        rows = batch.select([c for c in batch.schema.names if c != "content"]).to_pylist()
        for i, row in enumerate(rows):
            if storage is None:
                yield row, batch.column("content")[i].as_py()
                continue
            try:
                handle = _SeekableFile(storage[0].open_input_file(f"{storage[1]}/{row['path']}"))
            except FileNotFoundError:
                yield row, None
                continue
            yield row, handle
            handle.close()


def _files(path: str, infos: Sequence[zipfile.ZipInfo]) -> list[tuple[zipfile.ZipInfo, dict]]:
    """The file entries of an archive, numbered from 1, with the columns that describe them."""
    files = [info for info in infos if not info.is_dir()]
    return [(info, dict(archive_path=path, entry_no=k, entry_name=info.filename,
                        member_name=info.filename.rsplit("/", 1)[-1], member_size=info.file_size))
            for k, info in enumerate(files, 1)]


def _health(path: str, archive: zipfile.ZipFile | None, infos: Sequence[zipfile.ZipInfo]) -> dict:
    if archive is None:
        return dict(archive_path=path, entry_no=0, status="corrupt")
    n_dirs = sum(1 for info in infos if info.is_dir())
    return dict(archive_path=path, entry_no=0, status="ok" if len(infos) > n_dirs else "empty",
                n_files=len(infos) - n_dirs, n_dirs=n_dirs)


def _expand(schema: pa.Schema, with_content: bool, with_health: bool, chunk_bytes: int | None, root: str | None,
            carry: Sequence[str] = ()):
    """A ``mapInArrow`` function emitting member rows, and one health row per archive when asked.

    Each row repeats its archive's ``carry`` columns.
    """

    def members(archive, files) -> Iterator[dict]:
        for info, meta in files:
            if not with_content and chunk_bytes is None:
                _check(archive, [info])
                yield meta
            elif chunk_bytes is None:
                yield meta | dict(content=archive.read(info))
            else:
                with archive.open(info) as member:
                    for chunk_no, first_line, data in line_chunks(member, chunk_bytes):
                        yield meta | dict(chunk_no=chunk_no, first_line=first_line, content=data if with_content else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Output(schema)
        for row, source in _sources(batches, root):
            carried = {c: row[c] for c in carry}
            archive, infos = _open(source) if source is not None else (None, [])
            files = _files(row["path"], infos)
            held, size, checked = [], 0, False
            try:
                for member in members(archive, files):
                    held.append(member | carried)
                    size += len(member.get("content") or b"")
                    if size >= _FLUSH_BYTES and not checked:
                        _check(archive, [info for info, _ in files[member["entry_no"] - 1:]])
                        checked = True
                    if checked:
                        for member in held:
                            out.add(member)
                        held = []
                        if out.size >= _FLUSH_BYTES:
                            yield out.take()
            except _BAD_ARCHIVE:
                archive, held = None, []
            if with_health:
                out.add(_health(row["path"], archive, infos) | carried)
            for member in held:
                out.add(member)
            if out.size >= _FLUSH_BYTES:
                yield out.take()
        if out.size:
            yield out.take()

    return run


def spread(archives: DataFrame, *parts: str) -> DataFrame:
    """Archives, or ``parts`` of them, hashed by path over the session's shuffle partitions, to expand them in parallel.

    Expansion is CPU work on few, large rows, and a small table of archive bytes may read as one
    or two partitions. The explicit number keeps adaptive execution from merging them back. Only
    compressed bytes, or only paths when archives are opened from storage, cross the shuffle.
    """
    return archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path", *parts)


def _archive_input(archives: DataFrame, root: str | None, carry: Sequence[str] = ()) -> DataFrame:
    return archives.select("path", *([] if root is not None else ["content"]), *carry)


def zip_expand(archives: DataFrame, with_content: bool = True, root: str | None = None) -> DataFrame:
    """One row per file entry of every readable archive, in central-directory order.

    ``entry_no`` counts file entries from 1; directory entries give no row; ``member_name`` is the
    entry name after its last '/'; ``content`` holds the uncompressed bytes unchanged (left out
    when ``with_content`` is false, for listings that only need names and sizes). With ``root``,
    ``path`` is relative to that folder and archives are opened from storage.
    """
    schema = _member_arrow(with_content, False, False)
    return _archive_input(archives, root).mapInArrow(_expand(schema, with_content, False, None, root), _ddl(schema))


def expand_with_health(archives: DataFrame, with_content: bool = True, chunk_bytes: int | None = None,
                       root: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Members and health in one pass: an ``entry_no = 0`` row per archive carries
    ``status, n_files, n_dirs``; rows with ``entry_no >= 1`` are members as in :func:`zip_expand`,
    or their line-aligned chunks (``chunk_no``, ``first_line``) when ``chunk_bytes`` is given.
    Every row repeats the archive's ``carry`` columns (text or bigint). Persist the result once per
    run; every later stage reads it instead of the archives."""
    schema = _member_arrow(with_content, True, chunk_bytes is not None)
    schema = pa.schema([*schema, *_carried(archives, carry)])
    return _archive_input(archives, root, carry).mapInArrow(
        _expand(schema, with_content, True, chunk_bytes, root, carry), _ddl(schema))


def _carried(archives: DataFrame, carry: Sequence[str]) -> list[pa.Field]:
    kinds = dict(archives.dtypes)
    return [pa.field(c, pa.int64() if kinds[c] == "bigint" else pa.string()) for c in carry]


def list_entries(archives: DataFrame, root: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """The central directories: health and member rows as in :func:`expand_with_health`, without content.

    ``unit`` numbers an archive's groups of consecutive entries; a group is as much as one task should
    read. ``status`` covers the directory alone, since no entry is decompressed.
    """
    schema = pa.schema([*_BASE_FIELDS, pa.field("unit", pa.int32()), *_HEALTH_FIELDS, *_carried(archives, carry)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Output(schema)
        for row, source in _sources(batches, root):
            carried = {c: row[c] for c in carry}
            archive, infos = _open(source) if source is not None else (None, [])
            out.add(_health(row["path"], archive, infos) | carried)
            unit, size = 0, 0
            for _, meta in _files(row["path"], infos):
                if size and size + meta["member_size"] > UNIT_BYTES:
                    unit, size = unit + 1, 0
                size += meta["member_size"] + _READ
                out.add(meta | carried | dict(unit=unit))
                if out.size >= _FLUSH_BYTES:
                    yield out.take()
        if out.size:
            yield out.take()

    return _archive_input(archives, root, carry).mapInArrow(run, _ddl(schema))


class _Copied:
    """A member whose bytes are written to a staged file while they are read."""

    def __init__(self, member, target):
        self._member, self._target = member, target

    def read(self, n: int) -> bytes:
        data = self._member.read(n)
        self._target.write(data)
        return data


def read_entries(wanted: DataFrame, chunk_bytes: int = CHUNK_BYTES, root: str | None = None, staging: str | None = None,
                 carry: Sequence[str] = (), with_content: bool = True) -> DataFrame:
    """Line-aligned chunks of chosen entries, each decompressed once.

    ``wanted`` has ``path``, ``content`` unless archives are opened under ``root``, the ``carry`` columns and
    ``entries``, an array of ``(entry_no, staged_path)``. An entry with a staged path is also written there,
    under the folder ``staging``. A damaged entry gives a row with ``damaged`` true and no content, and its
    staged file is not written. The output must be stored before :func:`undamaged` reads it.
    """
    schema = pa.schema([*_BASE_FIELDS, *_CHUNK_FIELDS, pa.field("content", pa.binary()), pa.field("damaged", pa.bool_()),
                        *_carried(wanted, carry)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from lakeload.sinks.staging import StagedFiles

        out = _Output(schema)
        staged = StagedFiles(staging) if staging is not None else None
        for row, source in _sources(batches, root):
            carried = {c: row[c] for c in carry}
            archive, infos = _open(source) if source is not None else (None, [])
            files = _files(row["path"], infos)
            for entry in row["entries"]:
                meta = dict(archive_path=row["path"], entry_no=entry["entry_no"])
                try:
                    if archive is None:
                        raise EOFError("the archive has changed")
                    info, meta = files[entry["entry_no"] - 1]
                    with archive.open(info) as member, (
                            staged.open(entry["staged_path"]) if staged and entry["staged_path"] else nullcontext()) as target:
                        source = member if target is None else _Copied(member, target)
                        for chunk_no, first_line, data in line_chunks(source, chunk_bytes):
                            if with_content:
                                out.add(meta | carried | dict(chunk_no=chunk_no, first_line=first_line, content=data, damaged=False))
                            if out.size >= _FLUSH_BYTES:
                                yield out.take()
                except _BAD_ARCHIVE:
                    out.add(meta | carried | dict(damaged=True))
                    break
        if out.size:
            yield out.take()

    columns = ["path", *([] if root is not None else ["content"]), "entries", *carry]
    return wanted.select(*columns).mapInArrow(run, _ddl(schema))


def damaged_archives(chunks: DataFrame) -> DataFrame:
    """``archive_path`` of the archives with a damaged entry, from stored :func:`read_entries` output."""
    return chunks.where("damaged").select("archive_path").distinct()


def undamaged(rows: DataFrame, damaged: DataFrame) -> DataFrame:
    """``rows`` without those of damaged archives; archives listed with a status become 'corrupt'."""
    if "status" not in rows.columns:
        return rows.join(damaged, "archive_path", "left_anti")
    bad = F.col("_bad").isNotNull()
    cleared = {c: F.when(~bad, F.col(c)).alias(c) for c in ("n_files", "n_dirs")} | {
        "status": F.when(bad & (F.col("entry_no") == 0), F.lit("corrupt")).otherwise(F.col("status")).alias("status")}
    return (rows.join(damaged.withColumn("_bad", F.lit(True)), "archive_path", "left").where(~bad | (F.col("entry_no") == 0))
            .select(*[cleared.get(c, F.col(c)) for c in rows.columns]))


def health_of(expanded: DataFrame) -> DataFrame:
    """``path, status, n_files, n_dirs`` from :func:`expand_with_health` output."""
    return expanded.where(F.col("entry_no") == 0).select(
        F.col("archive_path").alias("path"), "status", "n_files", "n_dirs")


def members_of(expanded: DataFrame) -> DataFrame:
    """Member rows (or chunk rows) from :func:`expand_with_health` output."""
    return expanded.where(F.col("entry_no") >= 1).drop("status", "n_files", "n_dirs")


def member_list(expanded: DataFrame) -> DataFrame:
    """One row per member, without bytes, from whole or chunked expansion output."""
    members = members_of(expanded)
    if "chunk_no" in members.columns:
        members = members.where(F.col("chunk_no") == 0).drop("chunk_no", "first_line")
    return members.drop("content") if "content" in members.columns else members


def archive_health(archives: DataFrame) -> DataFrame:
    """``path, status, n_files, n_dirs`` for every archive; counts are NULL for a corrupt one."""
    return health_of(expand_with_health(archives, with_content=False))


def _qualified(spark, root: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def relative_path(spark, root: str, path: F.Column) -> F.Column:
    """``path`` (as Spark's file sources report it) relative to the folder ``root``."""
    prefix = _qualified(spark, root) + "/"
    return F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1)))


def _existing(spark, root: str, folders: Sequence[str]) -> list[str]:
    """The ``folders`` under ``root`` that exist, as full paths."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [full for f in folders if fs.exists(path(full := f"{root.rstrip('/')}/{f}"))]


def read_landing_zone(spark, root: str, glob: str | None = None, folders: Sequence[str] | None = None) -> DataFrame:
    """A landing folder read as archives: ``path`` relative to ``root``, ``length``, ``content``.

    Uses Spark's ``binaryFile`` source, which reads bytes only when a plan keeps ``content``, so a
    listing that selects ``path`` and ``length`` never opens a file. The source skips zero-byte
    files and names starting with '_' or '.'. With ``folders`` (relative to ``root``), only those are
    listed, so a run's listing does not grow with the landing zone's age.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    found = [root] if folders is None else _existing(spark, root, folders)
    if not found:
        return spark.createDataFrame([], "path string, modification_time timestamp, length long, content binary")
    df = reader.load(found)
    return df.select(relative_path(spark, root, F.col("path")).alias("path"),
                     F.col("modificationTime").alias("modification_time"), "length", "content")


def landing_listing(spark, root: str, folders: Sequence[str] | None = None) -> DataFrame:
    """The listing of a landing folder: ``object_key, size_bytes, last_modified``; no content read."""
    return read_landing_zone(spark, root, folders=folders).select(F.col("path").alias("object_key"),
                                                 F.col("length").alias("size_bytes"),
                                                 F.col("modification_time").alias("last_modified"))
