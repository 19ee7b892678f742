"""Statement shapes on small cases, and header batches against a plain model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.functions.text import statement_tokens, without_repeated_literals
from quire.plans import documents, workload


@pytest.mark.parametrize("text,shape", [
    ("a IN (1, 'x')", "a in ( ? )"),
    ("SELECT  *\tFROM T1 -- all\nWHERE x=1.5e3", "select * from t1 where x = ?"),
    ("select /* 'note' */ 'it''s', 2,3 , b", "select ? , b"),
    ('Select "A b", \'\' from é$1', 'select "A b" , ? from é$1'),
    ("f(?, ?) , ( 1 )", "f ( ? ) , ( ? )"),
    ("x = 'open", "x = ?"),
    ("a /* open", "a"),
    ("a - -1 / 2", "a - - ? / ?"),
    ("1, a, 1,", "? , a , ? ,"),
    ("", ""),
    ("'" + "''" * 50_000 + "a' b", "? b"),
])
def test_shape(spark, text, shape):
    tokens = spark.createDataFrame([(text,)], "text string").select(statement_tokens(F.col("text")).alias("t"))
    assert tokens.select(F.array_join(without_repeated_literals(F.col("t")), " ")).first()[0] == shape


def test_shapes_keep_all_work(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/sql_stats.parquet").distinct()
    want = rows.agg(F.count_distinct("sql_id"), F.sum("executions")).first()
    got = workload.statement_shapes(spark, small_dir).agg(F.sum("statements"), F.sum("executions")).first()
    assert tuple(got) == tuple(want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_header_batches_are_added_whole_or_not_at_all(spark, request, folder):
    base = request.getfixturevalue(folder)
    batches = spark.read.parquet(f"{base}/header_batches.parquet").select("batch_id", "items").collect()
    held = [r["id"] for r in spark.read.parquet(f"{base}/lob_header.parquet").select("id").collect()]
    ids = {b["batch_id"]: [i and i["id"] for i in b["items"] or []] for b in batches}
    top = max([0, *(i for i in held if i), *(i for b in ids.values() for i in b if i is not None)])
    table, want = set(held), [(i, None) for i in held]
    for batch, items in sorted(ids.items()):
        given = [i for i in items if i is not None]
        if len(given) > len(set(given)) or table & set(given):
            continue
        table |= set(given)
        for i in items:
            top += i is None
            want.append((top if i is None else i, batch))
    got = [(r["id"], r["batch_id"]) for r in documents.append_header_batches(spark, base).select("id", "batch_id").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
