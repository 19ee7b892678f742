"""Tool calls of chats: linked to their results, ordered, checked and serialised.

A call may use the result of another by giving ``"$<id>"`` as an argument. Calls
are ordered so that each comes after those whose results it uses, between the
other messages of the chat.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from json import dumps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.stored import numbered, stored

REFERENCE = r'"\$([^"\\]+)"'
# Variant type names that stand for each JSON schema type.
TYPES = {"string": "^STRING$", "integer": r"^BIGINT$|^DECIMAL\(\d+,0\)$", "number": "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$",
         "boolean": "^BOOLEAN$", "array": "^ARRAY", "object": "^OBJECT"}
# Texts in quotes, numbers, and what lies between them in JSON.
JSON_TOKEN = r"""(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"?|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|[^"0-9-]++|."""
# Numbers with more zeros than this before or after their digits are written with an exponent.
MOST_ZEROS = 20
MOST_CHARS = 2_147_483_647


def plain_number(number: Column) -> Column:
    """The one form of a JSON number: ``1e2``, ``100.0`` and ``100`` give ``100``."""
    fraction = F.regexp_extract(number, r"\.([0-9]+)", 1)
    written = F.ltrim(F.concat(F.regexp_extract(number, "^-?([0-9]+)", 1), fraction), F.lit("0"))
    digits = F.rtrim(written, F.lit("0"))
    exponent = F.regexp_extract(number, "[eE](.+)", 1)
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    # Number of digits before the decimal point; below 0, zeros follow it.
    point = F.length(written) - F.length(fraction) + power
    missing = point - F.length(digits)
    plain = (F.when((missing >= 0) & (missing <= MOST_ZEROS), F.rpad(digits, point, F.lit("0")))
             .when((missing < 0) & (point > 0), F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
             .when((point <= 0) & (point >= -MOST_ZEROS), F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .otherwise(F.concat(F.lit("0."), digits, F.lit("e"), point.cast("string"))))
    sign = F.when(number.startswith("-"), "-").otherwise("")
    return F.when(digits == "", "0").otherwise(F.coalesce(F.concat(sign, plain), number))


def plain_numbers(json: Column) -> Column:
    """JSON text in which equal numbers are written alike."""
    tokens = F.regexp_extract_all(json, F.lit(JSON_TOKEN), F.lit(0))
    return F.when(json.rlike("[0-9][.eE]|-0"), F.array_join(F.transform(
        tokens, lambda t: F.when(t.rlike("^-?[0-9]"), plain_number(t)).otherwise(t)), "")).otherwise(json)


def schema_errors(name: Column, arguments: Column, schemas: Mapping[str, Mapping], used: Column) -> Column:
    """What is wrong with the arguments of a call (``array<string>``).

    Each schema has ``properties`` (name to a ``type``, an ``enum`` of values, both or
    neither) and ``required`` names. References to the results of the ``used`` calls pass
    for any type.
    """
    value = F.try_parse_json(arguments)
    errors = F.array(F.lit("unknown tool"))
    for tool, schema in schemas.items():
        checks = []
        for key, rule in schema["properties"].items():
            found = F.schema_of_variant(F.try_variant_get(value, f"$['{key}']", "variant"))
            text = F.try_variant_get(value, f"$['{key}']", "string")
            given = found.isNotNull() & ~F.coalesce(text.startswith("$") & F.array_contains(used, F.substring(text, 2, MOST_CHARS)), F.lit(False))
            if "type" in rule:
                checks.append(F.when(given & ~found.rlike(TYPES[rule["type"]]), F.lit(f"{key} is not of type {rule['type']}")))
            if "enum" in rule:
                allowed = [v if isinstance(v, str) else dumps(v) for v in rule["enum"]]
                checks.append(F.when(given & ~F.coalesce(text.isin(allowed), F.lit(False)), F.lit(f"{key} is not an allowed value")))
            if key in schema.get("required", ()):
                checks.append(F.when(found.isNull(), F.lit(f"{key} is missing")))
        unknown = F.transform(F.array_except(F.json_object_keys(arguments), F.array(*map(F.lit, schema["properties"]))),
                              lambda k: F.concat(k, F.lit(" is unknown")))
        all_errors = F.concat(F.array_compact(F.array(*checks)), F.coalesce(unknown, F.array().cast("array<string>")))
        errors = F.when(name == tool, all_errors).otherwise(errors)
    is_object = F.schema_of_variant(value).startswith("OBJECT")
    return F.when(~F.coalesce(is_object, F.lit(False)), F.array(F.lit("arguments are no JSON object"))).otherwise(errors)


def call_levels(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """``conv_id, id, level, place`` of ``calls`` (``conv_id, id, turn``), where ``uses``
    has a row ``conv_id, id, place, uses`` for each call used and the user's turn.

    ``level`` is 0 for calls that use no other, else one more than the highest level
    used. ``place`` is the latest turn among a call and all it depends on. Calls in a
    circle, and those that need them, have no row."""
    waiting = stored(uses.select("conv_id", "id", "place", "uses"))
    newest = stored(calls.join(waiting, ["conv_id", "id"], "left_anti").select(
        "conv_id", "id", F.lit(0).alias("level"), F.col("turn").alias("place")))
    levels = [newest]
    while not newest.isEmpty():
        met = newest.select("conv_id", F.col("id").alias("uses"), F.col("place").alias("met"))
        reached = stored(waiting.join(met, ["conv_id", "uses"]).groupBy("conv_id", "id").agg(
            F.max(F.greatest("place", "met")).alias("met")))
        waiting = stored(waiting.join(met, ["conv_id", "uses"], "left_anti").join(reached, ["conv_id", "id"], "left").select(
            "conv_id", "id", F.greatest("place", "met").alias("place"), "uses"))
        # Calls whose last open reference was placed in the step before.
        newest = stored(reached.join(waiting, ["conv_id", "id"], "left_anti").select(
            "conv_id", "id", F.lit(len(levels)).alias("level"), F.col("met").alias("place")))
        levels.append(newest)
    return reduce(DataFrame.unionByName, levels)


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Whole chats in training order: one row per message and per call.

    ``messages`` has ``conv_id``, ``turn``, ``text``, ``calls`` (array of ``id``,
    ``name``, ``arguments``), ``call_id``, which marks a message as the result of that
    call, and perhaps ``role``. A result is part of its call's row. A call stands at
    ``place``: its own turn, or the last turn of the calls it uses if that is later;
    other messages stand at their turn, before the calls. Sort by ``conv_id, place,
    level, turn, id`` with NULLs first to get this order from a stored table.

    ``level`` is NULL for calls in a circle and for all that is no call, ``result_turn``
    for calls without a result. Of repeated ids in a chat the first turn is linked (equal
    turns: the smallest content); the others keep rows of their own. ``errors`` lists
    these and what breaks the tool's schema. ``json`` is the canonical message; arguments
    that are no JSON stand in it as text.
    """
    role = F.col("role") if "role" in messages.columns else F.lit(None).cast("string").alias("role")
    rows, _ = numbered(messages.select("conv_id", "turn", role, "text", "calls", "call_id"))
    first = F.lit(True).alias("first")
    made = rows.select("row", "conv_id", "turn", F.posexplode("calls").alias("n", "call")).where("call IS NOT NULL").select(
        "row", "n", "conv_id", "turn", "call.id", "call.name", plain_numbers(F.col("call.arguments")).alias("arguments"))
    firsts = made.where("id IS NOT NULL").groupBy("conv_id", "id").agg(
        F.min(F.struct("turn", "name", "arguments", "row", "n")).alias("call")).select("call.row", "call.n", first)
    calls = stored(made.join(firsts, ["row", "n"], "left"))
    linked = calls.where("first")
    uses = stored(calls.select("row", "n", "first", "conv_id", "id", F.col("turn").alias("place"), F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("uses"))
        .join(linked.select("conv_id", F.col("id").alias("uses")), ["conv_id", "uses"]))
    used = uses.groupBy("row", "n").agg(F.collect_set("uses").alias("used"))
    levels = call_levels(linked, uses.where("first")).select("*", first)
    answers = rows.where("call_id IS NOT NULL").select("row", "conv_id", "turn", "text", F.col("call_id").alias("id"))
    results = stored(answers.groupBy("conv_id", "id").agg(F.min(F.struct("turn", "text", "row")).alias("result")).join(
        linked.select("conv_id", "id", "first"), ["conv_id", "id"]))

    none = F.array().cast("array<string>")
    repeated = (F.when(F.col("id").isNull(), F.array(F.lit("call without an id")))
                .when(F.col("first").isNull(), F.array(F.lit("repeated id"))).otherwise(none))
    arguments = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant")).alias("arguments")
    called = (calls.join(used, ["row", "n"], "left").join(levels, ["conv_id", "id", "first"], "left")
              .join(results, ["conv_id", "id", "first"], "left").select(
        "conv_id", F.coalesce("place", "turn").alias("place"), "id", "name", "level", "turn", F.col("result.turn").alias("result_turn"),
        F.concat(schema_errors(F.col("name"), F.col("arguments"), schemas, F.coalesce("used", none)), repeated).alias("errors"),
        F.to_json(F.struct(arguments, "id", "name", F.col("result.text").alias("result"))).alias("json")))
    taken = F.col("result.row")
    unlinked = answers.join(results, ["conv_id", "id"], "left").where(taken.isNull() | (taken != F.col("row"))).select(
        "conv_id", F.col("turn").alias("place"), "id", F.col("turn").alias("result_turn"),
        F.array(F.when(taken.isNull(), "result without a call").otherwise("repeated result")).alias("errors"),
        F.to_json(F.struct("id", F.col("text").alias("result"))).alias("json"))
    said = rows.where("call_id IS NULL AND (text IS NOT NULL OR calls IS NULL OR size(calls) = 0)").select(
        "conv_id", F.col("turn").alias("place"), "turn", none.alias("errors"), F.to_json(F.struct("role", "text")).alias("json"))
    parts = called.unionByName(unlinked, allowMissingColumns=True).unionByName(said, allowMissingColumns=True)
    return parts.orderBy("conv_id", "place", "level", "turn", "id")
