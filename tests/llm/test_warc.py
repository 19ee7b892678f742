"""Archives are written and read back whole; filters act on headers."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quire.llm.warc import RecordStream, WarcReader, packed_record, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, record_type string, first int"
PAGES = [(3, "http://a/3", "<p>same</p>"), (1, "http://a/1", "<p>same</p>"), (2, None, "<p>same</p>"), (4, "http://b/4", None),
         (5, "http://b/5", ""), (6, "http://b/6 x\ny", "caf\u00e9 \u65e5\u672c\r\n\r\nWARC/1.1\r\n"), (7, "http://b/7", "x" * 3_000_000),
         (1, "http://a/1", "<p>same</p>"), (None, "http://a/n", "<p>same</p>"), (None, "http://a/n", "only")]


def _write(spark, path, **options):
    write_archive(spark.createDataFrame([(*p, "r", 1) for p in PAGES], SCHEMA).repartition(3), path, **options)


def _digest(text):
    return "sha1:" + base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_come_back_whole(spark, tmp_path, compression):
    _write(spark, str(tmp_path / "all"), compression=compression)
    got = read_archive(spark, str(tmp_path / "all")).collect()
    first = {"<p>same</p>": 1, "": 4, None: 4}
    want = []
    for i, url, html in PAGES:
        again = html in first and i != first[html]
        want.append((f"<urn:page:{'' if i is None else i}>", "revisit" if again else "response", url and " ".join(url.split()),
                     f"<urn:page:{first[html]}>" if again else None, _digest(html), len((html or "").encode()),
                     None if again else (html or "").encode()))
    assert sorted([(r["record_id"], r["record_type"], r["target_uri"], r["refers_to"], r["payload_digest"], r["payload_length"],
                    None if r["payload"] is None else bytes(r["payload"])) for r in got], key=str) == sorted(want, key=str)
    assert {r["payload_length"] for r in read_archive(spark, str(tmp_path / "all"), payload=False).where("payload IS NULL").collect()} == {
        w[5] for w in want}


def test_small_pages_are_all_stored(spark, tmp_path):
    _write(spark, str(tmp_path / "all"), least_bytes=5)
    assert read_archive(spark, str(tmp_path / "all")).where("record_type = 'revisit' AND payload_length < 5").count() == 0
    write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0


def test_filters_reach_the_reader(spark, tmp_path, capfd):
    _write(spark, str(tmp_path / "all"))
    records = read_archive(spark, str(tmp_path / "all"))
    chosen = records.where((F.col("record_type") == "response") & F.col("target_uri").startswith("http://b/") & (F.col("payload_length") > 0))
    assert {r["record_id"] for r in chosen.collect()} == {"<urn:page:6>", "<urn:page:7>"}
    chosen.explain()
    plan = capfd.readouterr().out
    assert "payload_length" in plan.split("Filter")[1].split("\n")[0] and "record_type" not in plan.split("Filter")[1].split("\n")[0]
    assert records.where("refers_to IS NULL AND record_type IN ('revisit', 'warcinfo')").count() == 0


def test_unfinished_files_do_not_count_and_payloads_are_skipped(spark, tmp_path):
    folder = tmp_path / "all"
    _write(spark, str(folder), compression="none")
    (folder / "part-lost.warc").write_bytes(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 9\r\n\r\ncut")
    assert read_archive(spark, str(folder)).count() == len(PAGES)

    class Headers(io.BytesIO):
        def read(self, size=-1):
            raise AssertionError("a payload was read")

    reader = WarcReader({"path": str(folder), "payload": "skip"})
    paths = [path for part in reader.partitions() for path in part.paths]
    assert sum(len(list(reader._records(Headers(Path(path).read_bytes())))) for path in paths) == len(PAGES)


def test_foreign_archives(spark, tmp_path):
    """A compressed archive with a folded header line and other record types."""
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    page = (b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://c/\r\n  1\r\nContent-Type: application/http; msgtype=response\r\n"
            b"Content-Length: 24\r\n\r\nHTTP/1.0 404 No\r\n\r\nhello\r\n\r\n")
    Path(tmp_path / "x.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(page))
    got = [(r["record_type"], r["target_uri"], bytes(r["payload"])) for r in read_archive(spark, str(tmp_path)).collect()]
    assert got == [("warcinfo", None, b"a: b"), ("response", "http://c/ 1", b"hello")]


def test_compressed_payloads_are_passed_over(tmp_path):
    """Damage behind the headers goes unnoticed until a payload is read."""
    noise = random.Random(5).randbytes(300_000)
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 300000\r\n\r\n" + noise + b"\r\n\r\n"
    packed = packed_record(record)
    assert gzip.decompress(packed * 3) == record * 3
    damaged = packed[:150_000] + bytes(1000) + packed[151_000:]
    (tmp_path / "x.warc.gz").write_bytes(damaged * 3 + packed)

    def read(payload):
        reader = WarcReader({"path": str(tmp_path), "payload": payload})
        return [n for part in reader.partitions() for batch in reader.read(part) for n in batch["payload_length"].to_pylist()]

    assert read("skip") == [300_000] * 4
    with pytest.raises(zlib.error):
        read("read")


def test_moving_in_compressed_files():
    """Members with and without lengths, read in pieces between jumps."""
    rnd = random.Random(7)
    parts = [rnd.randbytes(rnd.choice([0, 1, 50, 70_000])) * rnd.choice([1, 3]) for _ in range(40)]
    plain = b"".join(parts)
    packed = b"".join(packed_record(p) if rnd.random() < 0.6 else gzip.compress(p) for p in parts)
    for _ in range(20):
        stream, at = io.BufferedReader(RecordStream(io.BytesIO(packed)), 1 << 13), 0
        while at < len(plain):
            size = rnd.choice([1, 100, 9_000, 200_000])
            assert stream.read(size) == plain[at:at + size]
            at = min(at + size, len(plain)) + rnd.choice([0, 10, 5_000, 150_000])
            if at < len(plain):
                stream.seek(at - stream.tell(), io.SEEK_CUR)
    with pytest.raises(EOFError):
        RecordStream(io.BytesIO(packed_record(b"abc" * 99)[:-9])).readall()
