"""Strict JSON parsing with Spark's built-in functions.

By default, Spark's JSON reader accepts single quotes, NaN, top-level arrays and trailing text after the
closing brace. It rejects quoted numbers, and reformats 0.00010 as 1.0E-4 in string columns. None of
this is suitable for a staging load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegralType, MapType

from tunemart.functions.text import to_finite_number, to_integer
from tunemart.schemas import TEXT, record
from tunemart.sources.json_paths import JsonMapping, JsonPath

NOT_OBJECT = "not_object"
BAD_VALUE = "bad_value"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damage",
}
_SENTINEL_FIELD = "_seal"

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Captures the text up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|"{_STRING_CONTENT_PATTERN}")*+)(-?[0-9][0-9.eE+-]*+)'
)
# Prefix for numbers temporarily quoted during parsing. Random enough not to collide with real data.
_NUMBER_MARKER = "n7c1e5a90f3b24d68:"
# These match the start of a value where Spark may have reformatted a float, and an unquoted float in a raw record.
_REFORMATTED_FLOAT_PATTERN = r'^(-?[0-9]+\.|"-?Infinity|[\[{])'
_UNQUOTED_FLOAT_PATTERN = r"[:,\[]\s*+-?[0-9]++[.eE]"
# Spark preserves the formatting of short decimals from 0.001 to under ten million that have no redundant zeros.
_CANONICAL_FLOAT_PATTERN = (
    r"(?:[1-9][0-9]{0,6}+|0(?!\.000))\.(?:[0-9]{1,8}+(?<!0)|0)(?![0-9eE])"
)
_NON_CANONICAL_FLOAT_PATTERN = (
    rf"[:,\[]\s*+-?(?!{_CANONICAL_FLOAT_PATTERN})[0-9]++[.eE]"
)


def parse_records(df: DataFrame, mapping: JsonMapping) -> DataFrame:
    """Parse the JSON in the `raw` column, adding the mapped columns, `reason` and `bad_key`.

    Whitespace-only records are dropped. `reason` is null for a valid record, `not_object` if the
    text is not exactly one JSON object, and `bad_value` if a value cannot be cast to its column's
    type; `bad_key` then identifies the first such value. Keys are case-sensitive, and the last
    occurrence of a duplicate key is used. In string columns, non-string values are kept as JSON text.
    """
    if conflicts := {name.lower() for name in mapping.schema.names} & {
        *df.columns,
        "reason",
        "bad_key",
    }:
        raise ValueError(f"these column names are taken: {sorted(conflicts)}")
    marked_json = F.regexp_replace(
        "raw", _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    quoted_json = F.when(F.col("raw").rlike(_UNQUOTED_FLOAT_PATTERN), marked_json)
    value_exprs, bad_key_exprs = [], []
    for position, (field, path) in enumerate(
        zip(mapping.schema, mapping.paths, strict=True)
    ):
        text = F.col(f"_text{position}")
        if field.dataType == TEXT:
            # Reparse with numbers quoted to preserve their digits, but only if a float may have been reformatted.
            unquoted = F.regexp_replace(
                _extract_path_value(quoted_json, path),
                f'"?{_NUMBER_MARKER}([^"]*)"?',
                "$1",
            )
            original_text = F.when(
                may_have_reformatted_float(text, F.col("raw")), unquoted
            )
            value_exprs.append(F.coalesce(original_text, text).alias(field.name))
        else:
            typed_value = _cast_value(text, field.dataType)
            value_exprs.append(typed_value.alias(field.name))
            bad_key_exprs.append(
                F.when(
                    text.isNotNull() & typed_value.isNull(), ".".join(map(str, path))
                )
            )
    bad_key = F.coalesce(*bad_key_exprs, F.lit(None).cast(TEXT)).alias("bad_key")
    reason = F.when(~F.col("_is_object"), NOT_OBJECT).when(
        F.isnotnull("bad_key"), BAD_VALUE
    )
    return (
        _with_text_values(df.filter(F.col("raw").rlike(r"\S")), mapping)
        .select(*df.columns, *value_exprs, bad_key, "_is_object")
        .withColumn("reason", reason)
        .drop("_is_object")
    )


def may_have_reformatted_float(text: Column, raw: Column) -> Column:
    """Check whether a value parsed as a string may contain a float formatted differently than in `raw`."""
    return text.rlike(_REFORMATTED_FLOAT_PATTERN) & (
        ~raw.contains(text) | raw.rlike(_NON_CANONICAL_FLOAT_PATTERN)
    )


def explode_object_keys(df: DataFrame) -> DataFrame:
    """Explode each valid JSON object in `raw` into one row per top-level `json_key`, with its value's `json_type`.

    The last occurrence of a duplicate key is used. Each object also yields one row with a null key
    and type, so that objects can be counted in the same pass.
    """
    # Prefix every string with "s" to distinguish it from other types once all values are parsed as text.
    prefixed_json = F.regexp_replace("raw", f'"({_STRING_CONTENT_PATTERN})"', '"s$1"')
    objects_df = _with_parsed_object(df, prefixed_json, MapType(TEXT, TEXT)).filter(
        "_object IS NOT NULL"
    )
    entries_df = objects_df.withColumns(
        {"_keys": F.map_keys("_object"), "_entries": F.map_entries("_object")}
    )
    deduplicated_entries = """
        if(size(array_distinct(_keys)) = size(_keys), _entries,
           filter(_entries, (entry, i) -> NOT array_contains(slice(_keys, i + 2, size(_keys)), entry.key)))"""
    json_type = """
        CASE coalesce(left(value, 1), 'n')
            WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    exploded_df = entries_df.selectExpr(
        *df.columns, f"inline(array_append({deduplicated_entries}, NULL))"
    )
    return exploded_df.selectExpr(
        *df.columns,
        "substr(key, 2) AS json_key",
        f"if(key IS NULL, NULL, {json_type}) AS json_type",
    )


def _with_text_values(df: DataFrame, mapping: JsonMapping) -> DataFrame:
    """Add `_is_object` and one string column per mapped path: `_text0`, `_text1` and so on."""
    keys = list(dict.fromkeys([*(path[0] for path in mapping.paths), _SENTINEL_FIELD]))
    parsed_df = _with_parsed_object(
        df, F.col("raw"), record(**dict.fromkeys(keys, TEXT))
    )
    # Spark resolves field names case-insensitively, so the parsed values are accessed by position.
    positional_struct = F.col("_object").cast(
        record(**{f"v{index}": TEXT for index in range(len(keys))})
    )
    text_cols = {}
    for position, path in enumerate(mapping.paths):
        value = F.col(f"_object.v{keys.index(path[0])}")
        if len(path) > 1:
            value = F.when(
                value.isNotNull() & _record_has_path(path),
                _extract_path_value(value, path[1:]),
            )
        text_cols[f"_text{position}"] = value
    return parsed_df.withColumn("_object", positional_struct).withColumns(
        {"_is_object": F.isnotnull("_object"), **text_cols}
    )


def _with_parsed_object(df: DataFrame, text: Column, schema: DataType) -> DataFrame:
    """Parse `text` into `_object`, which is null unless the text is exactly one JSON object.

    The text is parsed in an array between two sentinels, which stay adjacent to the object only if
    there is no trailing content. Sentinels contain the record's hash, so a record cannot forge one.
    """
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), "_hash", F.lit('"}'))
    envelope = F.concat(
        F.lit('{"_list":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        envelope, record(_list=ArrayType(schema), _damage=TEXT), _STRICT_JSON_OPTIONS
    )
    sentinels_match = f"size(_list) = 3 AND get(_list, 0).{_SENTINEL_FIELD} = _hash AND get(_list, 2).{_SENTINEL_FIELD} = _hash"
    return (
        df.withColumn("_hash", F.xxhash64("raw").cast(TEXT))
        # Use a generator so the JSON is parsed only once: Catalyst does not inline it into downstream filters.
        .select("*", F.inline(F.array(parsed))).selectExpr(
            *df.columns,
            f"if(_damage IS NULL AND {sentinels_match}, get(_list, 1), NULL) AS _object",
        )
    )


def _extract_path_value(text: Column, path: JsonPath) -> Column:
    """Extract the value at a path, parsing each level as strings to support mixed-type arrays."""
    for step in path:
        if isinstance(step, int):
            text = F.get(F.from_json(text, "array<string>"), step)
        else:
            text = F.from_json(text, record(**{step: TEXT})).getField(step)
    return text


def _record_has_path(path: JsonPath) -> Column:
    """Check that the path exists in `raw`. `_extract_path_value` alone would also traverse JSON-encoded strings."""
    steps = "".join(
        f"[{step}]" if isinstance(step, int) else f"['{step}']" for step in path
    )
    return F.get_json_object("raw", f"${steps}").isNotNull()


def _cast_value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return to_finite_number(text)
    return text.try_cast(data_type)
