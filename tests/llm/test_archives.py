"""Conversion of legacy archives. Their contents are made up for the tests."""

import gzip

import pytest

from dimsync.llm.legacy_archives import arc_records, convert, read_warc, skipped_ranges

ABOUT = {1: b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n", 2: b"2 0 x\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}


def archive(version, records):
    middle = b" 200 - - 0 f" if version == 2 else b""
    out = b"filedesc://f.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s\n" % (middle, len(ABOUT[version]), ABOUT[version])
    for url, kind, block in records:
        out += b"%s 192.0.2.1 20010203040506 %s%s %d\n%s\n" % (url, kind, middle, len(block), block)
    return out


def test_both_versions_and_equal_payloads(spark, tmp_path):
    page = b"HTTP/1.1 200 OK\r\nX-Name: %s\r\n\r\n%s"
    one = archive(1, [(b"http://a/1", b"text/html", page % (b"a", b"hello\nworld")), (b"dns:a", b"text/dns", b"192.0.2.1")])
    two = archive(2, [(b"http://b/with space", b"text/html", page % (b"b", b"hello\nworld")), (b"http://b/2", b"text/html", page % (b"c", b""))])
    files = [("one", one), ("two", two), ("cut", one[:-20]), ("empty", b""), ("none", None), ("junk", b"no archive\n")]
    out = convert(spark.createDataFrame(files, "path string, content binary"), str(tmp_path))
    found = read_warc(out).collect()
    assert len(found) == 5  # the last record of the archive that was cut short is lost
    assert sorted(r["type"] for r in found) == ["resource", "response", "response", "revisit", "revisit"]
    by_id = {r["record_id"]: r for r in found}
    for r in found:
        assert r["date"] == "2001-02-03T04:05:06Z"
        if r["type"] == "revisit":
            original = by_id[r["refers_to"]]
            assert (original["type"], original["payload_digest"], original["payload_bytes"]) == ("response", r["payload_digest"], r["payload_bytes"])
    assert {r["target_uri"]: bytes(r["payload"]) for r in found if r["type"] == "resource"} == {"dns:a": b"192.0.2.1"}
    assert {r["http_headers"]["x-name"] for r in found if r["http_headers"]} == {"a", "b", "c"}


@pytest.mark.parametrize("version", [1, 2])
def test_damaged_and_gzipped_archives(version):
    """The damage is made up: a header without a length, and lengths that are too small and too large."""
    records = [(b"http://a/%d" % i, b"text/html", b"block %d\nof text" % i) for i in range(5)]
    whole = archive(version, records)
    urls = lambda content, skipped=None: [(fields[0][-1], block) for _, fields, block in arc_records(content, skipped)]
    every = [(str(i), r[2]) for i, r in enumerate(records)]
    assert urls(whole) == every
    at = [whole.index(r[0]) for r in records]
    line = whole[at[2] : whole.index(b"\n", at[2])]
    for length in (b"none", b"3", b"40"):
        damaged = whole.replace(line, line[:-2] + length)
        skipped = []
        assert urls(damaged, skipped) == every[:2] + every[3:]
        assert skipped == [(at[2], damaged.index(records[3][0]), False)]
    assert urls(whole[whole.index(b"\n") :]) == urls(b"junk\n" + whole) == every
    cuts = [0, *at, len(whole)]
    members = [gzip.compress(whole[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    assert urls(gzip.compress(whole)) == urls(b"".join(members)) == every
    members[3] = members[3][:12] + b"\xff" * 8 + members[3][20:]
    skipped = []
    assert urls(b"".join(members), skipped) == every[:2] + every[3:]
    begin = sum(map(len, members[:3]))
    assert skipped == [(begin, begin + len(members[3]), True)]


def test_skipped_ranges_are_told(spark):
    files = [("junk", b"no archive\n"), ("none", None), ("good", archive(1, [(b"http://a/", b"text/html", b"x")]))]
    found = skipped_ranges(spark.createDataFrame(files, "path string, content binary")).collect()
    assert [tuple(r) for r in found] == [("junk", 0, 11, False)]
