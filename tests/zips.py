"""Small ZIP archives built in memory for tests, including broken ones."""

from __future__ import annotations

import io
import zipfile


def make_zip(entries: list[tuple[str, bytes | None]], compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    """A ZIP holding ``entries`` in order; ``None`` content makes a directory entry."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression) as zf:
        for name, data in entries:
            if data is None:
                zf.writestr(zipfile.ZipInfo(name if name.endswith("/") else name + "/"), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def corrupt_crc(content: bytes) -> bytes:
    """A stored (uncompressed) archive with one data byte flipped, so its CRC check fails."""
    data = bytearray(content)
    marker = data.find(b"flip-me")
    data[marker] ^= 0x01
    return bytes(data)


def brute_expand(content: bytes) -> tuple[str, list[tuple[int, str, str, int, bytes]]]:
    """Status and ``(entry_no, entry_name, member_name, member_size, bytes)`` per file entry."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        infos = zf.infolist()
        files = [i for i in infos if not i.is_dir()]
        out = [(n, i.filename, i.filename.rsplit("/", 1)[-1], i.file_size, zf.read(i))
               for n, i in enumerate(files, start=1)]
    except Exception:
        return "corrupt", []
    return ("ok" if files else "empty"), out
