"""ZIP expansion against Python's own zipfile reading, on archives built here."""

import zipfile

import pytest
from pyspark.sql import functions as F

from lakeload.sources import archives as arc
from lakeload.sources.delimited import data_lines
from tests.zips import brute_expand, corrupt_crc, make_zip

# Made-up archive contents for the test, some deliberately broken.
GOOD = make_zip([("20240105Sites_HQ.csv", b"a,b\r\n1,2\r\n"), ("export/20240105/20240105Items_HQ.csv", b"x\n9\n"),
                 ("export/", None), ("dup/20240105Sites_HQ.csv", b"a,b\n3,4\n")])
ONLY_DIRS = make_zip([("folder/", None)])
EMPTY = make_zip([])
BAD_CRC = corrupt_crc(make_zip([("20240105Sites_HQ.csv", b"a,b\nflip-me\n")], zipfile.ZIP_STORED))
TRUNCATED = GOOD[: len(GOOD) // 2]
NOT_ZIP = b"readme: this is plain text\n"
BIG = make_zip([("20240105Big_HQ.csv", b"h1,h2\n" + b"".join(b"%d,v\xc3\xa9%d\r\n" % (i, i) for i in range(500)))])

ARCHIVES = [("a/good.zip", GOOD), ("a/dirs.zip", ONLY_DIRS), ("a/empty.zip", EMPTY), ("a/crc.zip", BAD_CRC),
            ("a/trunc.zip", TRUNCATED), ("a/text.txt", NOT_ZIP), ("a/big.zip", BIG)]


@pytest.fixture(scope="module")
def archives(spark):
    return spark.createDataFrame(ARCHIVES, "path string, content binary")


def test_zip_expand_matches_zipfile(archives):
    got = sorted((r.archive_path, r.entry_no, r.entry_name, r.member_name, r.member_size, bytes(r.content))
                 for r in arc.zip_expand(archives).collect())
    want = sorted((path, *entry) for path, content in ARCHIVES for entry in brute_expand(content)[1])
    assert got == want


def test_archive_health_matches_zipfile(archives):
    got = {r.path: (r.status, r.n_files, r.n_dirs) for r in arc.archive_health(archives).collect()}
    assert {p: s for p, (s, _, _) in got.items()} == {p: brute_expand(c)[0] for p, c in ARCHIVES}
    assert got["a/good.zip"] == ("ok", 3, 1)
    assert got["a/dirs.zip"] == ("empty", 0, 1)
    assert got["a/crc.zip"] == ("corrupt", None, None)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 64, 1 << 20])
def test_chunks_reassemble_members(archives, chunk_bytes):
    chunks = arc.members_of(arc.expand_with_health(archives, chunk_bytes=chunk_bytes)).collect()
    members = {}
    for r in sorted(chunks, key=lambda r: (r.archive_path, r.entry_no, r.chunk_no)):
        members.setdefault((r.archive_path, r.entry_no), []).append(r)
    for key, parts in members.items():
        assert [p.chunk_no for p in parts] == list(range(len(parts)))
        data = b"".join(bytes(p.content) for p in parts)
        line = 1
        for p in parts[:-1]:
            assert bytes(p.content).endswith(b"\n")
        for p in parts:
            assert p.first_line == line
            line += bytes(p.content).count(b"\n")
        whole = {(path, e[0]): e[4] for path, c in ARCHIVES for e in brute_expand(c)[1]}
        assert data == whole[key]


@pytest.mark.parametrize("chunk_bytes", [1, 5, 33])
def test_lines_from_chunks_equal_lines_from_whole_members(archives, chunk_bytes):
    whole = data_lines(arc.zip_expand(archives)).select("archive_path", "entry_no", "row_no", "line")
    chunked = data_lines(arc.members_of(arc.expand_with_health(archives, chunk_bytes=chunk_bytes))).select(
        "archive_path", "entry_no", "row_no", "line")
    assert sorted(whole.collect()) == sorted(chunked.collect())
    assert whole.where(F.col("archive_path") == "a/big.zip").count() == 500


def test_expansion_from_storage_equals_inline_bytes(spark, tmp_path, archives):
    for path, content in ARCHIVES:
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    landed = arc.read_landing_zone(spark, str(tmp_path))
    from_storage = arc.expand_with_health(landed, chunk_bytes=64, root=str(tmp_path))
    inline = arc.expand_with_health(archives, chunk_bytes=64)
    cols = ["archive_path", "entry_no", "member_name", "chunk_no", "content", "status"]
    assert sorted(from_storage.select(*cols).collect()) == sorted(inline.select(*cols).collect())
    # binaryFile skips zero-byte files only; every archive here has bytes.
    assert landed.count() == len(ARCHIVES)
