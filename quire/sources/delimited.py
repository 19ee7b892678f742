"""Delimited records of staged files, typed by a schema.

Records end in CRLF or LF and hold comma-separated fields. In double quotes, commas
are text and two quotes mean one. Spaces around fields and inside their quotes don't
count, empty and missing fields are NULL, and surplus fields are ignored. A record
that can't be read is returned with the reason, so a load never stops at one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A comma and the field after it; records get a comma in front.
_FIELD = rf',(\x20*+(?:{_QUOTED}\x20*+|(?:[^",\x20][^,]*+)?))'
_FIELDS = rf"^(?:{_FIELD}(?=,|\z))*+"
_NUMBER = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _trim(text: Column | str) -> Column:
    return F.btrim(text, F.lit(" "))


def raw_records(files: DataFrame) -> DataFrame:
    """``path, line_no, raw`` of each line that is not only spaces, counted from 1
    among all lines. ``raw`` may hold bytes that are no UTF-8."""
    # Latin-1 stands for any byte, so damaged files split into lines like others.
    lines = files.select("path", F.posexplode(F.split(F.decode("content", "ISO-8859-1"), r"\r?\n")).alias("__pos", "__line"))
    return lines.where(_trim("__line") != "").select(
        "path", (F.col("__pos") + 1).cast("int").alias("line_no"), F.encode("__line", "ISO-8859-1").cast("string").alias("raw"))


def _number(text: Column, kind: T.DecimalType) -> Column:
    """Rounded half away from zero to the type's scale; NULL if it does not fit."""
    # The first digit that is dropped decides the rounding, so the rest can go.
    short = F.regexp_replace(text, rf"^([+-]?)0*([0-9]+(?:\.[0-9]{{1,{kind.scale + 1}}})?)[0-9]*\z", "$1$2")
    value = F.round(short.try_cast(T.DecimalType(38, kind.scale + 1)), kind.scale)
    return F.when(text.rlike(_NUMBER), value).try_cast(kind)


def typed(text: Column, kind: T.DataType) -> Column:
    """A field as a value of its type; NULL if it does not fit."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DecimalType):
        return _number(text, kind)
    if isinstance(kind, (T.DateType, T.TimestampNTZType)):
        return F.when(text.rlike(_DATE), text).try_cast(kind)
    raise TypeError(f"fields of type {kind.simpleString()} can't be read")


def parse_records(records: DataFrame, schema: str | T.StructType, skip: Sequence[str] = ()) -> DataFrame:
    """``records`` with the fields of ``schema`` (strings, decimals, dates), without
    those to ``skip``, and ``reason``: NULL, or why the record is rejected
    (``bad_encoding``, ``unclosed_quote``, ``text_after_quote`` or ``bad_<field>``).
    The raw text of rejects shows damaged bytes as U+FFFD."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    joined = F.concat(F.lit(","), F.col("raw"))
    split = records.withColumn("__rest", F.regexp_replace(joined, _FIELDS, "")).withColumn(
        "__fields", F.when(F.col("__rest") == "", F.regexp_extract_all(joined, F.lit(_FIELD), F.lit(1))))
    texts, values, bad = [], [], F.lit(None).cast("string")
    for place, field in enumerate(schema):
        if field.name in skip:
            continue
        bare = _trim(F.get("__fields", F.lit(place)))
        inner = F.replace(F.substring(bare, F.lit(2), F.length(bare) - 2), F.lit('""'), F.lit('"'))
        text = F.when(bare.startswith('"'), _trim(inner)).otherwise(bare)
        texts.append(F.nullif(text, F.lit("")).alias(f"__{field.name}"))
        values.append(typed(F.col(f"__{field.name}"), field.dataType).alias(field.name))
        bad = F.coalesce(bad, F.when(F.col(f"__{field.name}").isNotNull() & F.col(field.name).isNull(), F.lit(f"bad_{field.name}")))
    rest = F.col("__rest")
    reason = (F.when(~F.is_valid_utf8("raw"), "bad_encoding")
              .when(rest.rlike(rf"^,\x20*+{_QUOTED}"), "text_after_quote").when(rest != "", "unclosed_quote").otherwise(bad))
    return (split.select("*", *texts).select("*", *values).withColumn("reason", reason)
            .select(*[F.make_valid_utf8("raw").alias(c) if c == "raw" else c for c in records.columns],
                    *[f.name for f in schema if f.name not in skip], "reason"))
