"""Quality rules, exact copies, mixing, languages, licences and tool calls."""

from __future__ import annotations

import json
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import cycle

import numpy as np
import pytest
from odd_texts import documents, empty
from pyspark.sql import functions as F

from quire.llm.exact_dedup import deduplicate, drop_copies
from quire.llm.language_id import identify_languages
from quire.llm.licenses import (CUE, HEADERS, TEMPLATES, full_texts, needed_terms, scan_licenses, template_vectors,
                                terms_of)
from quire.llm.mixing import mix_sources, mixed_documents
from quire.llm.ngram_join import drop_near_duplicates
from quire.llm.quality import fit_groups, judge_documents, keep_good_documents
from quire.llm.tool_calls import link_tool_calls, plain_numbers
from quire.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _statistics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_and_base_rules(spark):
    rnd = random.Random(3)
    parts = ["a", "b", "a b c", "\n", " ", "\t", "é", "#", "日本", "x y", "|"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 150))) for _ in range(300)] + [None, ""]
    docs = spark.createDataFrame([(t, "en", "s") for t in texts], "text string, lang string, source string")
    for r in judge_documents(docs).collect():
        want = _statistics(r["document"]["text"])
        assert tuple(r["statistics"])[:5] == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_outliers_go_and_clean_documents_stay(spark):
    rnd = random.Random(4)
    words = ["river", "stone", "the", "of", "morning", "light", "a", "garden", "walks", "quiet", "old", "house"]
    clean = [(i, " ".join(f"{rnd.choice(words)}{i % 3}" for _ in range(120)), "en", f"s{i % 2}", 1) for i in range(300)]
    bad = [(1000 + i, " ".join(rnd.choice(words) + "***$$" + str(k) for k in range(120)), "en", "s0", 1) for i in range(30)]
    kept = keep_good_documents(spark.createDataFrame(clean + bad, "doc_id long, text string, lang string, source string, kept int"))
    assert kept.columns == ["doc_id", "text", "lang", "source", "kept"]
    assert {r["doc_id"] for r in kept.collect()} == set(range(300))
    assert keep_good_documents(empty(spark)).count() == 0
    assert judge_documents(documents(spark)).count() == documents(spark).count()


def test_estimates_are_refitted_until_they_settle(spark):
    """Widely spread values with 30 % outliers take many steps."""
    rnd = random.Random(6)
    rows = [(g, *(rnd.gauss(0, 3) + (9 if i % 10 < 3 else 0) for _ in range(3))) for g in range(40) for i in range(200)]
    vectors = spark.createDataFrame(rows, "g int, a double, b double, c double")
    fits = {r["g"]: r for r in fit_groups(vectors, ["a", "b", "c"], [0.05] * 3, ["g"]).collect()}
    assert len(fits) == 40 and all(len(r["precision"]) == 9 for r in fits.values())
    for g, r in fits.items():
        x = np.array([v[1:] for v in rows if v[0] == g])
        d = x - r["centre"]
        near = x[np.argsort(np.einsum("ki,ij,kj->k", d, np.reshape(r["precision"], (3, 3)), d))[:150]]
        again = np.linalg.slogdet(1.61 * np.cov(near.T, bias=True) + 0.05 ** 2 * np.eye(3))[1]
        assert again > -np.linalg.slogdet(np.reshape(r["precision"], (3, 3)))[1] - 0.02


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text).cast("string")])
def test_copies_are_found_by_content(spark, digest):
    """Also with a digest that different texts share."""
    docs = documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[(r["text"] or "").translate(FOLD)].append(r["doc_id"])
    want = [(i, max(ids, key=lambda x: -1 if x is None else x), len(ids)) for ids in groups.values() for i in ids]
    found = deduplicate(docs, **({"digest": digest} if digest else {})).collect()
    assert sorted([tuple(r)[:3] for r in found], key=str) == sorted(want, key=str)
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)


def test_one_copy_stays(spark):
    docs = documents(spark)
    kept = drop_copies(docs)
    texts = [(r["text"] or "").translate(FOLD) for r in kept.collect()]
    assert kept.columns == docs.columns and len(texts) == len(set(texts))
    assert set(texts) == {(r["text"] or "").translate(FOLD) for r in docs.collect()}
    assert drop_copies(empty(spark)).count() == 0


@pytest.mark.parametrize("job, left", [(drop_copies, 20), (drop_near_duplicates, 20), (mixed_documents, 40)])
def test_rows_stay_matched_when_files_are_split_anew(spark, tmp_path, monkeypatch, job, left):
    """Every step reads the files in other splits than the step before."""
    rows = [(i, " ".join(f"w{i % 20}x{k}" for k in range(30)), "s") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6).write.parquet(f"{tmp_path}/docs")
    sizes, setting = cycle(["128m", "1k", "4k"]), "spark.sql.files.maxPartitionBytes"

    def split_anew(session, name):
        session.conf.set(setting, next(sizes))
        return fresh_dir(session, name)

    monkeypatch.setattr("quire.llm.stored.fresh_dir", split_anew)
    try:
        texts = [r["text"] for r in job(spark.read.parquet(f"{tmp_path}/docs")).collect()]
    finally:
        spark.conf.unset(setting)
    assert len(texts) == left and set(texts) == {text for _, text, _ in rows}


def test_mix_reaches_capped_targets(spark):
    sizes = {"a": [3, 4, 5], "b": [100, 50], "c": [200, 7, 0], None: [30] * 4}
    rows = [(s, " ".join(["w"] * n)) for s, ns in sizes.items() for n in ns]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string")
    mixed = mix_sources(docs).collect()
    total, weights = sum(map(sum, sizes.values())), {"a": 5, "b": 2, "c": 1, None: 5}
    target, free = {}, set(sizes)
    while True:
        unit = (total - sum(target.values())) / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * unit > 3 * sum(sizes[s])}
        if not over:
            break
        target |= {s: 3.0 * sum(sizes[s]) for s in over}
        free -= over
    target |= {s: weights[s] * unit for s in free}
    taken = Counter()
    for r in mixed:
        source = rows[r["doc_id"]][0]
        taken[source] += r["taken"]
        assert r["target"] == pytest.approx(target[source]) and r["taken"] <= 3 * r["size"]
        assert (r["position"] is None) == (r["taken"] == 0)
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    sequence = mixed_documents(docs)
    words = Counter()
    for r in sequence.collect():
        words[r["source"]] += len(WORD.findall(r["text"]))
    assert words == taken and sequence.columns == docs.columns
    assert mix_sources(documents(spark)).count() == documents(spark).count()
    assert mix_sources(empty(spark)).count() == mixed_documents(empty(spark)).count() == 0


def test_language_of_held_out_documents(spark):
    rnd = random.Random(5)
    words = {"en": "the and with from thing which would there".split(), "de": "und der nicht für über straße zwischen".split(),
             "fr": "être où les très avec après même leur".split()}
    rows = [(i, " ".join(rnd.choices(words[lang], k=30)), lang) for i in range(300) for lang in [rnd.choice("en de fr".split())]]
    rows += [(1000, None, "en"), (1001, "12 34", "de"), (1002, "the thing", None)]
    found = {r["doc_id"]: r for r in identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1 for i, _, lang in rows[:300])
    assert found[1000]["lang_pred"] == found[1001]["lang_pred"] == "und" and found[1002]["lang_pred"] == "en"
    assert identify_languages(empty(spark)).count() == 0


def test_licences_pass_down_the_tree(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "text"), ("a/b/c/y.txt", None),
             ("a/b/z.txt", "Story.\nLicensed under CC BY-NC 4.0."), ("q/w.txt", "no notice"), (None, "All rights reserved."),
             ("LICENSE", "Licensed under the Apache License, Version 2.0.")]
    found = {r["path"]: (r["license"], r["inherited_from"]) for r in scan_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/x.txt": ("MIT", "a"), "a/b/c/y.txt": ("MIT", "a"),
                     "a/b/z.txt": ("CC-BY-NC-4.0", None), "q/w.txt": ("Apache-2.0", ""), None: ("Proprietary", None),
                     "LICENSE": ("Apache-2.0", None)}


def test_whole_texts_and_headers_are_recognised(spark):
    """Source files and stories are made up for the test."""
    texts = {name.split()[0]: text for name, text in full_texts().items() if name.endswith(" text")}
    mit = texts["MIT"].split("\n", 2)[2].replace("<year> <copyright holders>", "2020 A. Writer")
    header = """ * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
"""
    story = "The river ran past the old house, and the garden of the mill was quiet in the morning. " * 40
    files = [(name, name, text) for name, text in texts.items()] + [
        ("MIT", "no title", mit), ("MIT", "spdx", "# SPDX-License-Identifier: MIT\nimport os\n"),
        ("MIT", "comment", "".join(f"// {line}\n" for line in mit.split("\n")) + "int main() { return 0; }\n" * 50),
        ("GPL-2.0", "head", texts["GPL-2.0"][:600]), ("GPL-2.0", "wrapped", f"/*\n{header} */\nint x;\n"),
        ("GPL-2.0", "spdx gpl", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
        ("Proprietary", "reserved", story + "\nAll rights reserved.\n"), (None, "story", story + "A poetic licence.")]
    found = {r["path"]: r["license"] for r in scan_licenses(
        spark.createDataFrame(files, "want string, path string, text string")).collect()}
    assert found == {path: want for want, path, _ in files}


def test_related_licences_are_told_apart(spark):
    """Notices of one family; a version without a template has no licence."""
    gnu = HEADERS["GPL-3.0 header"].replace("\n", "")
    files = [("AGPL-3.0", gnu.replace("General", "Affero General")), ("GPL-3.0", gnu), ("GPL-3.0", "Released under GPL v3"),
             ("LGPL-2.1", gnu.replace("General", "Lesser General").replace("version 3", "version 2.1")),
             ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"), ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
             ("Apache-1.1", "Apache License, Version 1.1"), (None, "Licensed under the Apache License, Version 7.5"),
             (None, "Licensed under CC BY-ND 3.0"), ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0")]
    found = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(
        [(f"{n}.txt", text) for n, (_, text) in enumerate(files)], "path string, text string")).collect()}
    assert found == {f"{n}.txt": want for n, (want, _) in enumerate(files)}


def test_no_close_notice_lacks_the_needed_terms():
    """Random word lists, compared with every template."""
    needed, (known, other, vectors) = needed_terms(TEMPLATES, 0.6), template_vectors(TEMPLATES)
    rnd, close = random.Random(2), 0
    for text in list(TEMPLATES.values()) * 200:
        words = Counter(w for w in terms_of(text) + ["river", "by", "the"] if rnd.random() < 0.6)
        weights = {w: n * known.get(w, other) for w, n in words.items()}
        norm = sum(v * v for v in weights.values()) ** 0.5 or 1
        if max(sum(weights.get(t, 0) * w for t, w in v.items()) / norm for v in vectors.values()) >= 0.6:
            close += 1
            assert needed & words.keys()
    assert close > 1000 and all(re.search(CUE, text) for text in full_texts().values())


def test_files_of_one_path_keep_their_ids(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/LICENSE", "Licensed under CC BY-NC 4.0."),
             (3, "b/LICENSE", "no notice")]
    found = scan_licenses(spark.createDataFrame(files, "id long, path string, text string"), id_col="id")
    assert {r["doc_id"]: r["license"] for r in found.collect()} == {1: "MIT", 2: "CC-BY-NC-4.0", 3: None}


def test_tool_calls_are_ordered_and_checked(spark):
    """Made-up chat turns: a chain of calls, a circle, and broken arguments."""
    schemas = {"add": {"properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, "required": ["x"]}}
    turns = [(1, 1, None, [("a", "add", '{"y": 2, "x": 1}'), ("b", "add", '{"x": "$a"}')], None), (1, 2, "3", None, "a"),
             (1, 3, None, [("c", "add", '{"x": "$b", "y": "$a"}'), ("d", "add", '{"x": "$e"}'), ("e", "add", '{"x": "$d"}')], None),
             (2, 1, None, [("a", "add", '{"y": 1.5, "z": 0}'), ("b", "add", "{"), ("c", "mul", "{}")], None), (2, 2, "?", None, "q")]
    messages = spark.createDataFrame(turns, "conv_id long, turn long, text string, "
                                            "calls array<struct<id string, name string, arguments string>>, call_id string")
    found = {(r["conv_id"], r["id"]): r for r in link_tool_calls(messages, schemas).collect()}
    assert {i: found[1, i]["level"] for i in "abcde"} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None}
    assert found[1, "a"]["json"] == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert not any(found[1, i]["errors"] for i in "abcde") and found[1, "a"]["result_turn"] == 2
    assert sorted(found[2, "a"]["errors"]) == ["x is missing", "y is not of type integer", "z is unknown"]
    assert [found[2, i]["errors"][0] for i in "bcq"] == ["arguments are no JSON object", "unknown tool", "result without a call"]
    assert link_tool_calls(messages.limit(0), schemas).count() == 0


def test_schemas_without_types(spark):
    """Made-up calls with an enumeration and a property of any kind."""
    schemas = {"f": {"properties": {"unit": {"enum": ["km", 5]}, "any": {}}}}
    calls = [("a", "f", '{"unit": "km", "any": [1]}'), ("b", "f", '{"unit": 5}'), ("c", "f", '{"unit": "mile"}')]
    messages = spark.createDataFrame([(1, 1, None, calls, None)], "conv_id long, turn long, text string, "
                                     "calls array<struct<id string, name string, arguments string>>, call_id string")
    found = {r["id"]: r["errors"] for r in link_tool_calls(messages, schemas).collect()}
    assert found == {"a": [], "b": [], "c": ["unit is not an allowed value"]}


def test_equal_numbers_are_written_alike(spark):
    """Numbers outside texts, compared as decimals; broken JSON stays broken."""
    groups = [["100", "1e2", "100.0", "1E+2", "1000e-1"], ["0", "-0", "0.00", "0e5", "-0.0"], ["-1.5", "-15e-1", "-1.50"],
              ["0.001", "1e-3", "0.0010"], ["1e300", "10e299", "1.0e300"], ["1.2e-40", "12e-41"], ["9007199254740993", "9007199254740993.0"]]
    rows = [(g, '{"a":[' + n + ',"1e2 \\" 1.0"]}') for g, ns in enumerate(groups) for n in ns] + [(-1, "01.0"), (-2, '{"a": 1.0.0'), (-3, None)]
    found = defaultdict(set)
    for r in spark.createDataFrame(rows, "g int, json string").select("g", plain_numbers(F.col("json")).alias("json")).collect():
        found[r["g"]].add(r["json"])
    assert all(len(found[g]) == 1 for g in range(len(groups)))
    for g, ns in enumerate(groups):
        number, text = json.loads(found[g].pop(), parse_float=Decimal, parse_int=Decimal)["a"]
        assert number == Decimal(ns[0]) and text == '1e2 " 1.0'
    assert found[-3] == {None} and all(spark.createDataFrame([(x,)], "x string").select(
        F.try_parse_json("x").isNull()).first()[0] for g in (-1, -2) for x in found[g])


def test_whole_chats_stay_in_order(spark):
    """Made-up turns: plain messages, a call that needs a later one, repeated ids and results."""
    schemas = {"f": {"properties": {"x": {"type": "integer"}}}}
    turns = [(1, 0, "system", "Be brief.", None, None), (1, 1, "user", "Hi", None, None),
             (1, 2, "assistant", "Wait.", [("a", "f", '{"x": "$b"}'), ("c", "f", '{"x": "$5"}')], None),
             (1, 3, "assistant", None, [("b", "f", '{"x": 1e2}'), ("a", "f", "oops"), (None, "f", "{}")], None),
             (1, 4, "tool", "7", None, "b"), (1, 5, "tool", "8", None, "b"), (1, 6, "user", None, None, None), (None, 1, "user", "?", None, "a")]
    messages = spark.createDataFrame(turns[::-1], "conv_id long, turn long, role string, text string, "
                                     "calls array<struct<id string, name string, arguments string>>, call_id string")
    rows = [(r["place"], r["id"], r["level"], r["errors"], json.loads(r["json"])) for r in link_tool_calls(messages, schemas).collect()]
    call = {"name": "f"}
    assert rows == [
        (1, "a", None, ["result without a call"], {"id": "a", "result": "?"}),
        (0, None, None, [], {"role": "system", "text": "Be brief."}), (1, None, None, [], {"role": "user", "text": "Hi"}),
        (2, None, None, [], {"role": "assistant", "text": "Wait."}),
        (2, "c", 0, ["x is not of type integer"], call | {"id": "c", "arguments": {"x": "$5"}}),
        (3, None, None, ["call without an id"], call | {"arguments": {}}),
        (3, "a", None, ["arguments are no JSON object", "repeated id"], call | {"id": "a", "arguments": "oops"}),
        (3, "b", 0, [], call | {"id": "b", "arguments": {"x": 100}, "result": "7"}),
        (3, "a", 1, [], call | {"id": "a", "arguments": {"x": "$b"}}),
        (5, "b", None, ["repeated result"], {"id": "b", "result": "8"}), (6, None, None, [], {"role": "user"})]
