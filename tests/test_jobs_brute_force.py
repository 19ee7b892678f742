"""Jobs with no SQL statement, checked against plain Python versions of
their rules on the small and odd tables."""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from quire.plans import loading, queues, workload

SCALES = ["sf0.001", "odd"]


def _table(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


@pytest.fixture(params=SCALES)
def base(request, data_root):
    return os.path.join(data_root, request.param)


# ------------------------------------------------------------- loading

def _fields(raw: str) -> list[str]:
    out, cur, quoted = [], "", False
    for ch in raw:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


def _unquote(s: str) -> str:
    return s[1:-1] if len(s) >= 2 and s.startswith('"') and s.endswith('"') else s


def _expected_documents(files: list[dict]) -> dict[int, str | None]:
    by_path = {f["path"]: f["content"] for f in files}
    manifests = sorted(f["path"] for f in files
                       if f["path"].startswith("file:/data/lobs/manifest/") and f["path"].endswith(".dat"))
    loaded: dict[int, str | None] = {}
    for path in manifests:
        lines = re.split(r"\r?\n", by_path[path].decode("utf-8", errors="replace"))
        for raw in lines:
            if raw.strip(" ") == "":
                continue
            fields = _fields(raw)
            id_text = _unquote(fields[0].strip(" ")).strip(" ")
            name = _unquote(fields[1].strip(" ")) if len(fields) > 1 else None
            name = name or None
            if not re.fullmatch(r"[+-]?[0-9]+", id_text):
                continue
            doc_id = int(id_text)
            if name is None:
                text = None
            else:
                content = by_path.get("file:/data/lobs/" + name)
                if content is None:
                    continue
                try:
                    text = content.decode("utf-8")
                except UnicodeDecodeError:
                    continue
            if doc_id in loaded:
                continue
            loaded[doc_id] = text
    return loaded


def test_load_documents_from_manifest(spark, base):
    got = {r["id"]: r["text"] for r in loading.load_documents_from_manifest(spark, base).collect()}
    assert got == _expected_documents(_table(base, "doc_files"))


def _utf8_over(value: str | None, limit: int) -> bool:
    return value is not None and len(value.encode("utf-8")) > limit


def test_bulk_insert_list_items_in_order(spark, base):
    limits = {"item1": 100, "item2": 100, "item3": 4000, "created_by": 100, "updated_by": 100}
    table: set[int] = set()
    want = set()
    for batch in sorted(_table(base, "list_batches"), key=lambda b: b["batch_id"]):
        items = batch["items"] or []
        ids = [it["id"] for it in items]
        ok = all(i is not None for i in ids) and len(set(ids)) == len(ids) and not (set(ids) & table) \
            and not any(_utf8_over(it[c], n) for it in items for c, n in limits.items())
        if ok:
            table |= set(ids)
            want |= {(it["id"], it["item1"], it["item2"], it["item3"], it["created_by"], it["updated_by"],
                      batch["batch_id"]) for it in items}
    got = {(r["id"], r["item1"], r["item2"], r["item3"], r["created_by"], r["updated_by"], r["batch_id"])
           for r in loading.bulk_insert_list_items(spark, base).collect()}
    assert got == want


# ------------------------------------------------------------ workload

def test_approx_latency_percentiles_within_rank_error(spark, base):
    rows = {tuple(sorted(r.items())) for r in _table(base, "sql_stats")}
    groups: dict[str, list[int]] = {}
    for r in rows:
        d = dict(r)
        groups.setdefault(d["parsing_schema_name"], []).append(d["elapsed_time"])
    got = workload.approx_latency_percentiles(spark, base).collect()
    assert {r["parsing_schema_name"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["parsing_schema_name"]])
        n = len(values)
        assert r["n"] == n
        for p, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            v = r[name]
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            slack = n / 10_000 + 1
            assert below <= p * n + slack and at_most >= p * n - slack


def _utf8_prefix(text: str, limit: int) -> str:
    out = ""
    for ch in text:
        if len((out + ch).encode("utf-8")) > limit:
            break
        out += ch
    return out


def test_top_statements(spark, base):
    rows = {(r["sql_id"], r["child_number"], r["sql_text"], r["elapsed_time"]) for r in _table(base, "sql_stats")}
    top = sorted(rows, key=lambda r: (-r[3], r[0], r[1]))[:15]
    want = [(s, c, _utf8_prefix(t, 55), e / 1_000_000) for s, c, t, e in top]
    got = [(r["sql_id"], r["child_number"], r["sql_text_short"], r["elapsed_seconds"])
           for r in workload.top_statements(spark, base).collect()]
    assert sorted(got, key=lambda r: (-r[3], r[0], r[1])) == want


# -------------------------------------------------------------- queues

def test_approx_distinct_series(spark, base):
    samples = _table(base, "queue_samples")
    labels = ["instance", "inst_id", "queue_name", "subscriber_name", "diskgroup", "wait_class"]
    exact: dict[str, tuple[int, set, set]] = {}
    for s in samples:
        n, series, subs = exact.get(s["metric"], (0, set(), set()))
        series.add(tuple(s[c] for c in labels))
        if s["subscriber_name"] is not None:
            subs.add(s["subscriber_name"])
        exact[s["metric"]] = (n + 1, series, subs)
    got = {r["metric"]: r for r in queues.approx_distinct_series(spark, base).collect()}
    assert set(got) == set(exact)
    for metric, (n, series, subs) in exact.items():
        assert got[metric]["n_rows"] == n
        assert math.isclose(got[metric]["series"], len(series), rel_tol=0.05, abs_tol=1)
        assert math.isclose(got[metric]["subscribers"], len(subs), rel_tol=0.05, abs_tol=1)
