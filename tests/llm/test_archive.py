import base64
import glob
import hashlib

import pytest

from tabstudy.llm import archive

ROWS = [(5, "http://a", "héllo"), (3, "http://b\r\nX: y", "héllo"), (9, None, None), (7, "http://c", ""), (8, "http://d", "x\r\n\r\nWARC/1.1"), (4, "http://e", "héllo")]
ROWS += [(None, "http://f", "héllo"), (11, "u", "long " * 50000)]
SCHEMA = "page_id long, url string, html string"


def sha1(t):
    return base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()


def test_index_and_records_round_trip(spark):
    pages = spark.createDataFrame(ROWS, SCHEMA)
    a = archive.write_archive(pages)
    got = {r["id"]: r for r in archive.read_index(a).collect()}
    assert len(got) == len(ROWS)
    for i, _, body in ROWS:
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len((body or "").encode()), sha1(body))
    assert {i: r["refers_to"] for i, r in got.items()} == {5: 3, 3: None, 9: 7, 7: None, 8: None, 4: 3, None: 3, 11: None}
    assert all((r["record_type"] == "revisit") == (r["refers_to"] is not None) for r in got.values())
    assert {r["id"]: bytes(r["payload"]).decode() for r in archive.read_records(a).collect()} == {i: b or "" for i, _, b in ROWS}
    assert a.payloads.count() == 4


def test_small_payloads_are_always_responses(spark):
    a = archive.write_archive(spark.createDataFrame(ROWS, SCHEMA), revisit_from=7)
    assert {r["record_type"] for r in archive.read_index(a).collect()} == {"response"}


def test_files_hold_valid_records(spark, scratch):
    a = archive.write_archive(spark.createDataFrame(ROWS, SCHEMA))
    archive.write_warc_files(a, f"{scratch}/warc")
    seen = {}
    for name in glob.glob(f"{scratch}/warc/part-*"):
        data = open(name, "rb").read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            n = int(fields["Content-Length"])
            block, data = rest[:n], rest[n:]
            assert data.startswith(b"\r\n\r\n")
            data = data[4:]
            seen[fields["WARC-Record-ID"]] = (fields, block.partition(b"\r\n\r\n")[2].decode())
    assert len(seen) == len(ROWS)
    for i, _, body in ROWS:
        fields, payload = seen[f"<urn:page:{'' if i is None else i}>"]
        assert payload == ("" if fields["WARC-Type"] == "revisit" else body or "")
        assert fields["WARC-Payload-Digest"] == "sha1:" + sha1(body)


def test_damage_and_empty_table(spark):
    a = archive.write_archive(spark.createDataFrame(ROWS, SCHEMA))
    broken = archive.Archive(a.records, a.payloads.selectExpr("content", "cast('other' as binary) payload"))
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_index(broken).collect()
    assert archive.read_index(archive.write_archive(spark.createDataFrame([], SCHEMA))).count() == 0
