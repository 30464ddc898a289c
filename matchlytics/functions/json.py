"""Strict JSON parsing with built-in expressions.

``from_json`` is lenient in two ways. First, it ignores content after the first value, so it accepts
``{"a": 1} junk``. To detect this, the input is parsed as the first element of an array, followed by
a sentinel that is the second and last element only if the input is exactly one value. Second, it
skips values that it cannot parse, which is visible only in the corrupt-record column.

It also reformats numbers, loses escapes of lone surrogates, and rejects very long numbers, very
long keys and deeply nested values. In the rare inputs that contain these, they are escaped as
strings before parsing. The parser's limit of 20 million characters per string still applies.
"""

import json
import secrets
from collections.abc import Collection, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from matchlytics.functions import nesting
from matchlytics.schemas import TEXT, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_STRICT_JSON_OPTIONS_SQL = f"map{tuple(chain(*_STRICT_JSON_OPTIONS.items()))}"
# Generated randomly per process so that input data cannot spoof a marker.
_SENTINEL = secrets.token_hex(8)
_ITEMS, _END, _KEY, _VALUE = (
    f"{role}_{_SENTINEL}" for role in ("items", "end", "key", "value")
)

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING_LITERAL = f'"({_STRING_CONTENT})"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_LONG_TEXT_THRESHOLD = 10_000
_LONG_KEY = rf'"(?:[^"\\]|\\.){{{_LONG_TEXT_THRESHOLD},}}+"(?=\s*+:)'
_HIGH_HALF, _LOW_HALF = (
    rf"\\u[dD][{digit}]\p{{XDigit}}{{2}}" for digit in ("89abAB", "c-fC-F")
)
# Matches values that may be numbers whose original formatting the parser would not preserve.
_NON_ROUND_TRIP_NUMBER = (
    r"[:,\[]\s*+(?=[-\d])(?!(?:0\.5|[01]\.0)[\s,}\]])(?:-0|-?\d{99}|-?\d++[.eE])"
)

# Each pattern advances to the next token to escape, tracking string literals and escape sequences.
_ESCAPE_RULES = (
    (
        rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}")*+)({_NUMBER})(?!\s*+:)',
        f'$1"<{_SENTINEL}$2{_SENTINEL}>"',
    ),
    (
        rf"\G((?:[^\\]++|{_HIGH_HALF}{_LOW_HALF}|(?!{_HIGH_HALF}|{_LOW_HALF})\\.)*+)\\u",
        rf"$1{_SENTINEL}\\\\u",
    ),
    (
        rf'\G((?:[^"]++|(?!{_LONG_KEY})"{_STRING_CONTENT}")*+)({_LONG_KEY})',
        f'$1"{_KEY}":$2,"{_VALUE}"',
    ),
)
_UNESCAPE_PATTERN = rf'"?<{_SENTINEL}|{_SENTINEL}>"?|{_SENTINEL}\\?(?=\\u)|"{_KEY}":|,"{_VALUE}"|{nesting.flatten_marker_pattern(_SENTINEL)}'


def with_json_object(
    df: DataFrame,
    output_col: str,
    text: Column,
    schema: StructType | MapType,
    as_json: Collection[str] = (),
) -> DataFrame:
    """Parse ``text`` into ``output_col``, which is null unless the text is exactly one JSON object.

    The schema's values must be strings. Keys are case-sensitive, and non-string values are returned
    as JSON text. Strings in the ``as_json`` fields are too, which distinguishes ``"1"`` from ``1``.
    A struct preserves the original number formatting; a map retains any escape markers.
    """
    is_struct = isinstance(schema, StructType)
    element_type = build_schema(schema, **{_END: TEXT}) if is_struct else schema
    wrapper_schema = build_schema(
        **{_ITEMS: ArrayType(element_type)}, fault=TEXT
    ).simpleString()
    wrapped = f"""concat('{{"{_ITEMS}":[', source, ',{{"{_END}":""}}]}}')"""
    items = f"read.box.{_ITEMS}"
    is_valid = f"read.box.fault IS NULL AND size({items}) = 2 AND get({items}, 1)['{_END}'] = ''"
    payload = f"get({items}, 0)"

    def field_sql(key: str) -> str:
        value = f"{payload}.{key}"
        return (
            _raw_json_value_sql("read.source", key, value)
            if key in as_json
            else _unescape_json_sql(value)
        )

    if is_struct:
        fields = ", ".join(f"{field_sql(key)} AS {key}" for key in schema.names)
        is_valid, payload = f"{is_valid} AND {payload} IS NOT NULL", f"struct({fields})"
    # Lambdas keep these steps out of whole-stage codegen, where the generated method would become
    # too large for the JVM to compile.
    steps = (
        f"text -> {_escape_json_sql('text')}",
        f"source -> struct(source, from_json({wrapped}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS_SQL}) AS box)",
        f"read -> if({is_valid}, {payload}, NULL)",
    )
    singleton_array = F.when(text.isNotNull(), F.array(text))
    for step in steps:
        singleton_array = F.call_function("transform", singleton_array, F.expr(step))
    # The generator blocks predicate pushdown, which would reparse the text for every filter.
    return df.withColumn(output_col, singleton_array).withColumn(
        output_col, F.explode_outer(output_col)
    )


def parse_flat_object(
    column: str, keys: Sequence[str], numeric_keys: Collection[str] = ()
) -> Column:
    """Extract ``keys`` from a flat JSON object without a parser; return null for other input.

    This fast path matches ``with_json_object`` for the most common format: one space after each
    colon and comma, numbers for ``numeric_keys``, and ASCII strings without escapes for the rest.
    """
    ascii_string = r'"[ !#-\[\]-~]*+"'
    numeric_key = f'"(?:{"|".join(numeric_keys)})"'
    entry = (
        f"(?:{numeric_key}: {_NUMBER}|(?!{numeric_key}){ascii_string}: {ascii_string})"
    )

    def field_sql(key: str) -> str:
        prefix, delimiters = (
            (f'"{key}": ', ",}") if key in numeric_keys else (f'"{key}": "', '"')
        )
        value = f"substring_index({column}, '{prefix}', -1)"
        for delimiter in delimiters:
            value = f"substring_index({value}, '{delimiter}', 1)"
        return f"if(contains({column}, '{prefix}'), {value}, NULL) AS {key}"

    is_flat = rf"{column} RLIKE r'\A\{{{entry}(?:, {entry})*+\}}\z'"
    return F.expr(f"if({is_flat}, struct({', '.join(map(field_sql, keys))}), NULL)")


def _escape_json_sql(text: str) -> str:
    is_deep = nesting.may_exceed_depth_sql(text)
    escaped = f"if({is_deep}, {nesting.flatten_json_sql(text, _SENTINEL)}, {text})"
    for pattern, replacement in _ESCAPE_RULES:
        escaped = f"regexp_replace({escaped}, r'{pattern}', r'{replacement}')"
    may_exceed_limits = f"octet_length({text}) > {_LONG_TEXT_THRESHOLD} OR {is_deep}"
    may_be_reformatted = (
        rf"contains({text}, r'\u') OR {text} RLIKE r'{_NON_ROUND_TRIP_NUMBER}'"
    )
    return f"if({may_exceed_limits} OR {may_be_reformatted}, {escaped}, {text})"


def _unescape_json_sql(value: str) -> str:
    return f"if(contains({value}, '{_SENTINEL}'), regexp_replace({value}, r'{_UNESCAPE_PATTERN}', ''), {value})"


def _raw_json_value_sql(source: str, key: str, value: str) -> str:
    """Build SQL that recovers the JSON text of a key's value after it was parsed as a string.

    Parsing as a string drops quotes, so ``"1"`` looks like ``1`` and a quoted object like an
    object. The source is reparsed to resolve this only if it contains escapes or the quoted value.
    """
    is_ambiguous = rf"""contains({source}, '\\') OR contains({source}, concat('"', {value}, '"'))"""
    variant_json = f"to_json(from_json({source}, '{key} variant', {_STRICT_JSON_OPTIONS_SQL}).{key})"
    unescaped = f"regexp_replace({variant_json}, r'{_UNESCAPE_PATTERN}', '')"
    quoted = rf"""get(regexp_extract_all({unescaped}, r'(?s)\A".*', 0), 0)"""
    return f"coalesce(if(isnotnull({value}) AND ({is_ambiguous}), {quoted}, NULL), {_unescape_json_sql(value)})"


def nested_literal(value: object, schema: str) -> Column:
    """Convert a nested Python value to a single literal that the optimizer decodes once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def unquote_json_string(text: Column) -> Column:
    """Decode ``text`` if it is exactly one JSON string; otherwise return it unchanged."""
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT_JSON_OPTIONS
    )
    is_string = text.rlike(rf"\A\s*+{_STRING_LITERAL}\s*+\z")
    return F.coalesce(F.when(is_string, F.get(parsed, 0)), text)


def json_number(text: Column) -> Column:
    """Cast JSON text to a double, mapping booleans to 1 and 0 and other non-numbers to null."""
    numeric_text = F.replace(
        F.replace(text, F.lit("true"), F.lit("1")), F.lit("false"), F.lit("0")
    )
    return numeric_text.try_cast("double")


def explode_key_types(df: DataFrame, text: Column) -> DataFrame:
    """Explode to one row per top-level key of ``text``, adding ``json_key`` and ``json_type``.

    Input without keys yields one row with a null key and the root value's type, or ``invalid``.
    For duplicate keys, the last value is used.
    """
    # Prefix each string's content with a quote so that a value's first character gives its type.
    tagged = F.col("_tagged")
    map_schema = MapType(TEXT, TEXT)
    parsed = df.withColumn("_tagged", F.regexp_replace(text, _STRING_LITERAL, '"\'$1"'))
    parsed = with_json_object(parsed, "_object", tagged, map_schema)
    keys = F.map_keys("_object")
    # Escaping moves a very long key into a separate entry, immediately before its value's entry.
    restored_keys = F.transform(
        keys,
        lambda k, i: F.when(k == _VALUE, F.map_values("_object")[i - 1]).otherwise(k),
    )
    has_duplicate_or_long_keys = (
        F.size(F.array_distinct(keys)) < F.size(keys)
    ) | F.array_contains(keys, _KEY)
    has_keys = F.coalesce(F.size(keys) > 0, F.lit(False))
    wrapped_value = F.when(~has_keys, F.concat(F.lit('{"value":'), tagged, F.lit("}")))
    parsed = with_json_object(parsed, "_box", wrapped_value, map_schema).select(
        *df.columns,
        "_object",
        F.when(has_duplicate_or_long_keys, restored_keys).alias("_names"),
        F.when(F.size("_box") == 1, _infer_tagged_value_type(F.col("_box")["value"]))
        .otherwise("invalid")
        .alias("_own_type"),
    )
    entries = parsed.select(
        "*", F.posexplode_outer("_object").alias("_at", "_key", "_value")
    )
    key = F.coalesce(F.get("_names", "_at"), "_key")
    later_keys = F.slice("_names", F.col("_at") + 2, F.size("_names"))
    keep_entry = F.col("_names").isNull() | (key != _KEY) & ~F.array_contains(
        later_keys, key
    )
    return entries.filter(keep_entry).select(
        *df.columns,
        F.regexp_replace(F.substr(key, F.lit(2)), _UNESCAPE_PATTERN, "").alias(
            "json_key"
        ),
        F.when(key.isNull(), F.col("_own_type"))
        .otherwise(_infer_tagged_value_type(F.col("_value")))
        .alias("json_type"),
    )


def _infer_tagged_value_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("'"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
