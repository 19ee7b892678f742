"""Paragraph changes, against a plain table of common subsequence lengths."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from quire.operators.revisions import common_length, paragraph_changes
from quire.plans import documents


def _common(old, new):
    best = [0] * (len(new) + 1)
    for a in old:
        row = [0]
        for k, b in enumerate(new):
            row.append(best[k] + 1 if a == b else max(best[k + 1], row[k]))
        best = row
    return best[-1]


def _changes(old, new):
    kept = _common(old, new)
    first = next((k + 1 for k in range(max(len(old), len(new))) if old[k:k + 1] != new[k:k + 1]), None)
    return kept, len(old) - kept, len(new) - kept, first


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=90), st.lists(st.integers(0, 4), max_size=90))
def test_common_length(old, new):
    assert common_length(old, new) == _common(old, new)


def test_long_lists():
    """Two orders of the same 40,000 items share what stays in place."""
    old = list(range(40_000))
    assert common_length(old, old[20_000:] + old[:20_000]) == 20_000
    assert common_length([i % 2 for i in old], [i % 3 % 2 for i in old]) > 20_000


CASES = {
    1: (["a", "b", "c"], ["x", "a", "c"]),
    2: (["a", None, None, "b"], [None, "a", None, "b", None]),
    3: (["a"], []),
    4: ([], ["a", "a"]),
    5: (["a", None], ["a", None]),
    6: (["a", "b"], ["a"]),
}


def test_small_documents(spark):
    """Also repeated rows, a document that is gone, and rows without document or position."""
    stored = [(100 * h + k, h, k, p, len(p or ""), "ADD3") for h, (old, _) in CASES.items() for k, p in enumerate(old, 1)]
    stored += stored[:2] + [(900, 9, 1, "gone", 4, "ADD3"), (901, None, 1, "q", 1, "ADD3"), (902, 1, None, "q", 1, "ADD3")]
    texts = [(h, "".join(f"<p>{p or ''}</p>" for p in new)) for h, (_, new) in CASES.items()] + [(7, None), (8, "")]
    got = paragraph_changes(
        spark.createDataFrame(texts, "id long, text string"),
        spark.createDataFrame(stored[::-1], "id long, header_id long, no long, fragment string, fragment_len long, memo string"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {h: _changes(*case) for h, case in CASES.items()} | {9: (0, 1, 0, 1)}


def test_whole_tables(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        old, new = {}, {}
        for r in sorted(set(documents._details(spark, base).where("header_id IS NOT NULL AND no IS NOT NULL").collect()),
                        key=lambda r: (r["no"], r["id"])):
            old.setdefault(r["header_id"], []).append(r["fragment"])
        for r in sorted(documents.extract_paragraphs_literal(spark, base).collect(), key=lambda r: r["no"]):
            new.setdefault(r["header_id"], []).append(r["fragment"])
        want = {h: _changes(old.get(h, []), new.get(h, [])) for h in old.keys() | new.keys()}
        assert {r[0]: tuple(r)[1:] for r in documents.document_revision_report(spark, base).collect()} == want
