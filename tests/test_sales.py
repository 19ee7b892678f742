"""Delimited sales files: parsed like a plain reader does, merged, and reported."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quire.plans import sales
from quire.store import TableStore

SCHEMA = "path string, content binary"


def _fields(record):
    """Fields of a record, or None if its quotes are wrong."""
    out, i = [], 0
    while i <= len(record):
        while record[i:i + 1] == " ":
            i += 1
        if record[i:i + 1] == '"':
            text, i = "", i + 1
            while record[i:i + 1] != '"' or record[i:i + 2] == '""':
                if i >= len(record):
                    return None
                text, i = text + record[i], i + (2 if record[i] == '"' else 1)
            i += 1
            while record[i:i + 1] == " ":
                i += 1
            if record[i:i + 1] not in ("", ","):
                return None
        else:
            end = record.find(",", i) if "," in record[i:] else len(record)
            text, i = record[i:end], end
        out.append(text.strip(" ") or None)
        i += 1
    return (out + [None] * 6)[:6]


def _number(text, digits, scale):
    if text is None:
        return None
    body = text[1:] if text[0] in "+-" else text
    whole, point, part = body.partition(".")
    if not (whole.isascii() and whole.isdigit()) or (point and not (part.isascii() and part.isdigit())):
        raise ValueError(text)
    value = Decimal(text).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    if abs(value) >= 10 ** (digits - scale):
        raise ValueError(text)
    return value


def _expected(files):
    rows = []
    for path, content in files:
        for n, line in enumerate(content.replace(b"\r\n", b"\n").split(b"\n"), 1):
            if not line.strip(b" "):
                continue
            try:
                f = _fields(line.decode())
                sale, product, quantity, amount = (_number(f[i], d, s) for i, d, s in ((0, 10, 0), (1, 10, 0), (4, 5, 0), (5, 10, 2)))
                assert len(f[3]) == 10
                day = dt.datetime.strptime(f[3], "%Y-%m-%d")
                month = next(name for name, end in sales.MONTHS if str(day) < end)
            except (UnicodeDecodeError, TypeError, ValueError, AssertionError, StopIteration):
                rows.append((path, n, *[None] * 6))
                continue
            rows.append((path, n, month, *(None if v is None else int(v) for v in (sale, product)), day,
                         None if quantity is None else int(quantity), amount))
    return rows


def _made_up_files():
    """Records made up for the test, with every kind of damage."""
    rnd = random.Random(1)
    parts = ['"', '""', ",", " ", "a", "1", "2023-02-28", "2023-01-31", "2023-13-01", "-7.5", "0.005", "99999.5", "x y", "é", "+3", "1e3", "."]
    lines = ["".join(rnd.choices(parts, k=rnd.randint(0, 14))) for _ in range(600)]
    for _ in range(600):
        fields = [rnd.choice(["1", "22", ' "3" ', "", "00000000000000000000000000000000000000000000007", "10000000000", "9999999999.4", "9999999999.5"]),
                  rnd.choice(["5", "6", ""]), rnd.choice(["note", '"a, ""b"""', "", 'say "hi"', '"open']),
                  rnd.choice(["2023-01-05", "2023-02-15", '" 2023-03-14 "', "2023-03-15", "2023-02-30", "2023-04-01", "1999-12-31", ""]),
                  rnd.choice(["2", "2.5", "-3", "", "100000"]), rnd.choice(["9.995", "-0.005", "", "1.5", "99999999.99", "99999999.995"])]
        lines.append(",".join(fields[:rnd.choice([4, 6, 6, 6])] + ["more"] * rnd.choice([0, 0, 1])))
    half = len(lines) // 2
    return [("b.csv", "\r\n".join(lines[:half]).encode()), ("a.csv", "\n".join(lines[half:]).encode() + b"\n1,2,\xff,2023-01-05,1,1\r\n"),
            ("c.csv", b""), ("d.csv", b"7,1,,2023-03-01,1,1.00\r\n7,1,,2023-01-01,2,1.00\n\n")]


def _key(row):
    return row[0], row[1]


@pytest.fixture(params=["made up", "sf0.01", "odd"])
def files(request, spark, data_root):
    if request.param == "made up":
        return _made_up_files()
    table = spark.read.parquet(f"{data_root}/{request.param}/sales_files.parquet")
    return [(r["path"], bytes(r["content"])) for r in table.select("path", "content").collect()]


def test_loaded_and_merged_tables(spark, tmp_path, files):
    spark.createDataFrame(files, SCHEMA).write.parquet(f"{tmp_path}/sales_files.parquet")
    want = _expected(files)
    got = [tuple(r) for r in sales.load_sales_files(spark, str(tmp_path)).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)
    last = {}
    for row in sorted((r for r in want if r[2]), key=_key):
        last[row[3] if row[3] is not None else _key(row)] = row
    merged = [tuple(r) for r in sales.merge_sales_files(spark, str(tmp_path)).collect()]
    assert sorted(merged, key=_key) == sorted(last.values(), key=_key)
    report = defaultdict(list)
    for row in want:
        if row[2] and "2023-02-15" <= str(row[5]) < "2023-03-15":
            report[row[4]].append(row)
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    assert {r[0]: tuple(r)[1:] for r in sales.product_sales_report(spark, str(tmp_path)).collect()} == {
        p: (len(rows), total([r[6] for r in rows]), total([r[7] for r in rows])) for p, rows in report.items()}


def test_files_merge_in_any_order_and_only_into_their_months(spark, tmp_path):
    files = _made_up_files()
    stores = [TableStore(spark, f"{tmp_path}/{k}") for k in range(2)]
    for file in files + files[:1]:
        sales.merge_sales(stores[0], spark.createDataFrame([file], SCHEMA))
    sales.merge_sales(stores[1], spark.createDataFrame(files, SCHEMA))
    for table in ("sales", "rejects", "repeats"):
        one, two = (s.read(table) for s in stores)
        assert one.count() == two.count() and one.exceptAll(two).isEmpty()
    before = stores[1].snapshot().tables["sales"]["folders"]
    sales.merge_sales(stores[1], spark.createDataFrame([("e.csv", b"123456,1,,2023-02-01,1,1\n")], SCHEMA))
    after = stores[1].snapshot().tables["sales"]["folders"]
    assert {part for part in after if after[part] != before[part]} == {"partition=sales_feb2023"}


def test_report_reads_only_two_months(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    sales.replace_sales(store, spark.createDataFrame(_made_up_files(), SCHEMA))
    report = sales.sales_by_product(store.read("sales"))
    plan = report._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [partition" in plan.toString()
    files = {f.rsplit("partition=")[1].split("/")[0] for f in sales.in_range(
        store.read("sales"), "sale_date", sales.MONTHS, sales.REPORT_FROM, sales.REPORT_TO).inputFiles()}
    read = {r[0] for r in sales.in_range(store.read("sales"), "sale_date", sales.MONTHS, sales.REPORT_FROM, sales.REPORT_TO)
            .select("partition").distinct().collect()}
    assert read == {"sales_feb2023", "sales_mar2023"} <= files
