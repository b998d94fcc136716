"""Tests for WARC I/O and fixity audits, using synthetic pages and deliberately corrupt replicas."""

from __future__ import annotations

import gzip
import shutil
from datetime import datetime
from hashlib import sha256
from itertools import accumulate

import pytest

from tallymill.llm import fixity
from tallymill.llm.fixity import MerkleTree, diff_replicas
from tallymill.llm.tables import PAGES
from tallymill.llm.warc import read_warc, write_warc
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5)


def record(number, zipped=True):
    body = generate_text(number, 30).encode()
    header = (
        f"WARC/1.0\r\nWARC-Target-URI: u{number}\r\ncontent-length: {len(body)}\r\n\r\n"
    )
    raw_record = header.encode() + body + b"\r\n\r\n"
    return gzip.compress(raw_record, mtime=0) if zipped else raw_record


def flipped(data):
    return data[:40] + bytes([data[40] ^ 1]) + data[41:]


def write_files(directory, files):
    directory.mkdir()
    for name, spans in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(b"".join(spans))
    return str(directory)


def test_round_trips_edge_case_pages(spark, out):
    rows = [
        (1, "https://example.com/한", "<p>é\r\n\r\nWARC/1.1\r\n</p>"),
        *[(2, "https://example.com/twice", "%s %d")] * 2,
        (None, None, None),
        (3, "https://example.com/\r\nForged: yes", generate_text(3, 400_000)),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES.ddl))
    assert (
        sum(count for _, count in write_warc(pages_df, str(out), CAPTURED_AT).collect())
        == 5
    )
    expected = [
        ((url or "").replace("\r\n", "%0D%0A"), (html or "").encode())
        for _, url, html in rows
    ]
    assert_same_rows(
        collect_sorted_rows(read_warc(spark, str(out)), "url", "content"), expected
    )
    first_file = gzip.decompress(min(out.glob("*.warc.gz")).read_bytes())
    assert (
        first_file.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2025-01-02T03:04:05Z\r\n" in first_file
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(out), CAPTURED_AT)


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
@pytest.mark.parametrize("split_bytes", [97, 10**6])
def test_spans_cover_every_byte_for_any_split_size(spark, tmp_path, name, split_bytes):
    spans = [record(n, name.endswith("gz")) for n in range(12)]
    spans[0], spans[5], spans[11] = b"junk", flipped(spans[5]), spans[11][:-9]
    records_df = read_warc(
        spark, write_files(tmp_path / "a b", {name: spans}), False, split_bytes
    )
    offsets = accumulate(map(len, spans), initial=0)
    assert collect_sorted_rows(records_df, "offset", "length", "digest", "url") == [
        (offset, len(span), sha256(span).digest(), None if n in (0, 5, 11) else f"u{n}")
        for n, (offset, span) in enumerate(zip(offsets, spans))
    ]


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_reads_arbitrarily_long_headers(spark, tmp_path, name):
    long_id = "9" * 2_000_000
    warc_dir = write_files(
        tmp_path / "a",
        {name: [record(n, name.endswith("gz")) for n in (1, long_id, 2)]},
    )
    actual = collect_sorted_rows(read_warc(spark, warc_dir), "url", "content")
    assert actual == [(f"u{n}", generate_text(n, 30).encode()) for n in (1, 2, long_id)]


@pytest.mark.parametrize("count", [5, 30_000])
def test_reads_all_records_in_gzip_member(spark, tmp_path, count):
    raw_records = [record(n, zipped=False) for n in range(count)]
    member = gzip.compress(
        b"".join([*raw_records[:2], b"two lines\nof junk\n", *raw_records[2:]]), 1
    )
    warc_dir = write_files(tmp_path / "a", {"a.warc.gz": [member, record(count)]})
    records_df = read_warc(spark, warc_dir, split_bytes=len(member) // 3)
    expected = [(f"u{n}", generate_text(n, 30).encode()) for n in range(count + 1)]
    rows = collect_sorted_rows(records_df, "offset", "place", "url", "content")
    assert [row[2:] for row in rows] == [*expected[:2], (None, None), *expected[2:]]


def test_audit_detects_each_corruption_type_and_skips_intact_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 1_000)
    monkeypatch.setattr(fixity, "SECTION_BYTES", 8_000)
    records = [record(n) for n in range(100, 300)]
    a, b, c = map(record, range(3))
    files = {
        "intact.warc.gz": (records, records),
        "deep/flip.warc.gz": (
            records,
            [*records[:150], flipped(records[150]), *records[151:]],
        ),
        "cut.warc.gz": ([a, a, b], [a]),
        "grown.warc.gz": ([a], [a, b]),
        "shifted.warc.gz": ([a, b], [a, b"junk", b]),
        "lost.warc.gz": ([c], []),
    }
    first_tree, second_tree = (
        MerkleTree.build(
            spark,
            write_files(
                tmp_path / str(replica), {n: f[replica] for n, f in files.items()}
            ),
        )
        for replica in (0, 1)
    )
    compared_dfs = []
    original_compare = fixity._compare_spans
    monkeypatch.setattr(
        fixity,
        "_compare_spans",
        lambda *dfs: compared_dfs.extend(dfs) or original_compare(*dfs),
    )
    diff_df = diff_replicas(first_tree, second_tree)
    assert collect_sorted_rows(
        diff_df, "file", "offset", "verdict", "url", "readable_in_second"
    ) == [
        ("cut.warc.gz", len(a), "missing", "u0", None),
        ("cut.warc.gz", 2 * len(a), "missing", "u1", None),
        ("deep/flip.warc.gz", sum(map(len, records[:150])), "altered", "u250", False),
        ("grown.warc.gz", len(a), "extra", "u1", True),
        ("lost.warc.gz", 0, "missing", "u2", None),
        ("shifted.warc.gz", len(a), "extra", None, False),
        ("shifted.warc.gz", len(a), "moved", "u1", True),
    ]
    assert compared_dfs[
        0
    ].count() < 15 and "PushedFilters: [In(shelf" in get_physical_plan(compared_dfs[0])


def test_identical_replicas_compare_only_root_hashes(spark, tmp_path):
    files = {"a.warc.gz": [record(1), record(2)]}
    first_tree, second_tree = (
        MerkleTree.build(
            spark,
            write_files(tmp_path / replica, files),
            str(tmp_path / f"{replica}-tree"),
        )
        for replica in ("first", "second")
    )
    shutil.rmtree(tmp_path / "second-tree" / "depth-1")
    assert diff_replicas(first_tree, MerkleTree(spark, second_tree.folder)).isEmpty()
    reordered_dir = write_files(
        tmp_path / "swapped", {"a.warc.gz": [record(2), record(1)]}
    )
    assert MerkleTree.build(spark, reordered_dir).root() != first_tree.root()


def test_empty_table_writes_empty_archive(spark, out):
    assert write_warc(
        spark.createDataFrame([], PAGES.ddl), str(out), CAPTURED_AT
    ).isEmpty()
    tree = MerkleTree.build(spark, str(out))
    assert len(tree.root()) == 64 and diff_replicas(tree, tree).isEmpty()
