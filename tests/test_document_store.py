"""Document changes keep headers, fragments and word indexes in step."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from quire.plans import document_store as D
from quire.plans import loading
from quire.plans.documents import DETAIL_COLUMNS
from quire.store import TableStore


def _paragraphs(text):
    """A plain scan for paragraphs: lower-case tags first, as long as any remain."""
    found, at = [], 0
    while text is not None:
        start = text.find("<p>", at)
        start = text.find("<P>", at) if start < 0 else start
        end = -1 if start < 0 else text.find("</p>", start + 3)
        end = text.find("</P>", start + 3) if start >= 0 and end < 0 else end
        if end < 0:
            break
        found.append(text[start + 3:end] or None)
        at = end + 4
    return found


def _words(rows):
    return sorted((w, i, n) for i, text in rows for w, n in Counter(
        x.lower() for x in re.findall(r"[^\W_]+", text or "")).items())


def _expected(details, changes):
    """Fragment rows after the changes, with old rows once each."""
    latest = {}
    for c in sorted(changes, key=lambda c: c["change_id"]):
        latest[c["header_id"]] = None if c["deleted"] else (c["text"],)
    rows = {tuple(d[c] for c in DETAIL_COLUMNS) for d in details}
    top = max((r[0] for r in rows), default=0)
    rows = {r for r in rows if r[1] not in latest}
    for header, text in sorted((h, t[0]) for h, t in latest.items() if t):
        for no, body in enumerate(_paragraphs(text), 1):
            top += 1
            rows.add((top, header, no, body, len(body or ""), "ADD3"))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_reach_all_tables(spark, data_root, tmp_path, scale):
    headers, details, changes = (spark.read.parquet(f"{data_root}/{scale}/{t}.parquet") for t in ("lob_header", "lob_detail", "doc_changes"))
    store = TableStore(spark, str(tmp_path))
    first = D.fill_store(store, headers, details.distinct())
    after = D.apply_changes(store, changes)
    want = _expected(details.collect(), changes.collect())
    assert sorted(map(tuple, after.read(D.FRAGMENTS).select(*DETAIL_COLUMNS).collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, D.apply_document_changes(spark, f"{data_root}/{scale}").collect()), key=str) == sorted(want, key=str)
    stored = {r["id"]: r for r in after.read(D.HEADERS).collect()}
    latest = {c["header_id"]: c for c in sorted(changes.collect(), key=lambda c: c["change_id"])}
    assert set(stored) == ({r["id"] for r in headers.collect()} | set(latest)) - {i for i, c in latest.items() if c["deleted"]}
    for i, c in latest.items():
        if not c["deleted"]:
            text = c["text"]
            assert (stored[i]["text"], stored[i]["text_len"], stored[i]["fragment_count"]) == (
                text, text and len(text) if text != "" else 0, None if text is None else len(_paragraphs(text)))
    assert sorted(map(tuple, after.read(D.WORDS).select("term", "id", "tf").collect())) == _words((i, r["text"]) for i, r in stored.items())
    assert sorted(map(tuple, after.read(D.FRAGMENT_WORDS).select("term", "id", "tf").collect())) == _words((r[0], r[3]) for r in want)
    touched = {f"bucket={r[0]}" for r in changes.select(D._bucket("header_id")).collect()}
    for name, table in first.tables.items():
        now = after.tables[name]["folders"]
        assert {part for part in table["folders"] if now.get(part) != table["folders"][part]} <= touched


def test_arrival_order_and_later_runs(spark, tmp_path):
    """Documents are made up for the test. Ids go on where the run before stopped,
    even if its fragments are gone."""
    headers = spark.createDataFrame([(1, "<p>a</p>", None, None), (2, "<p>b</p>", None, None)], "id long, text string, text_len long, fragment_count long")
    details = spark.createDataFrame([(7, 1, 1, "a", 1, "ADD2"), (8, 9, 1, "lost", 4, "ADD2")],
                                    "id long, header_id long, no long, fragment string, fragment_len long, memo string")
    schema = "change_id long, header_id long, deleted boolean, text string"
    feed = [(1, 1, False, "<p>old</p>"), (2, 1, None, "<p>x</p><P></P>"), (3, 3, False, "<p>new</p>"), (4, 2, True, None), (5, 5, True, None)]
    for k, rows in enumerate((feed, feed[::-1])):
        store = TableStore(spark, f"{tmp_path}/{k}")
        D.fill_store(store, headers, details)
        D.apply_changes(store, spark.createDataFrame(rows, schema))
        assert sorted(map(tuple, store.read(D.FRAGMENTS).select("id", "header_id", "no", "fragment").collect())) == [
            (8, 9, 1, "lost"), (9, 1, 1, "x"), (10, 1, 2, None), (11, 3, 1, "new")]
    D.apply_changes(store, spark.createDataFrame([(6, 3, True, None)], schema))
    D.apply_changes(store, spark.createDataFrame([(7, 4, False, "<p>later</p>")], schema))
    assert store.read(D.FRAGMENTS).where("header_id = 4").first()["id"] == 12


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_reports_every_record(spark, data_root, tmp_path, scale):
    base, store = f"{data_root}/{scale}", TableStore(spark, str(tmp_path))
    files = spark.read.parquet(f"{base}/doc_files.parquet")
    got = {(r["path"], r["line_no"]): tuple(r)[2:] for r in D.refresh_store(store, files).collect()}
    again = {(r["path"], r["line_no"]): tuple(r)[2:] for r in D.refresh_store(store, files).collect()}
    contents, seen, want = {r["path"]: bytes(r["content"]) for r in files.collect()}, set(), {}
    for r in sorted(loading.load_manifest_records(spark, base).collect(), key=lambda r: (r["path"], r["line_no"])):
        content = contents.get(loading.FILE_ROOT + (r["file_name"] or ""))
        text, status = None, "loaded"
        if r["id"] is None:
            status = "bad_id"
        elif r["file_name"] is not None:
            try:
                text = content.decode() if content is not None else None
                status = "missing" if content is None else "loaded"
            except UnicodeDecodeError:
                status = "bad_encoding"
        if status == "loaded" and r["id"] in seen:
            status = "repeated_id"
        totals = (None, None, None)
        if status == "loaded":
            seen.add(r["id"])
            totals = (None if text is None else len(text), None if text is None else len(_paragraphs(text)), len(_words([(0, text)])))
        want[r["path"], r["line_no"]] = (r["id"], status, *totals)
    assert got == again == want
    assert store.read("rejects").count() == sum(w[1] != "loaded" for w in want.values())


def test_damaged_manifests_become_rejects(spark):
    """A made-up manifest with bytes that are no UTF-8."""
    content = b"1,a.txt\n\xff2,a.txt\r\n3,\xfe.txt\n"
    files = spark.createDataFrame([("file:/data/lobs/manifest/x.dat", content), ("file:/data/lobs/a.txt", b"text")], "path string, content binary")
    loaded = loading.S.load_documents(files, loading.MANIFEST_PREFIX, loading.FILE_ROOT)
    assert [tuple(r) for r in loaded.rows.collect()] == [(1, "text")]
    assert {r["line_no"]: r["reason"] for r in loaded.rejects.collect()} == {2: "bad_id", 3: "missing"}
