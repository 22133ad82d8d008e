"""Test JSON record parsing. All records, including the malformed ones, are synthetic."""

import json
import random
import re

import pytest

from tests.support import frame, collect_sorted_rows
from tunemart.schemas import BIGINT, DOUBLE, INT, TEXT, record
from tunemart.sources.json_paths import JsonMapping
from tunemart.sources.json_records import (
    BAD_VALUE,
    NOT_OBJECT,
    may_have_reformatted_float,
    explode_object_keys,
    parse_records,
)

MAPPING = JsonMapping.by_name(record(n=BIGINT, small=INT, x=DOUBLE, s=TEXT))


def parse_texts(spark, texts, *columns, mapping=MAPPING):
    parsed_df = parse_records(
        frame(spark, "raw string", [(text,) for text in texts]), mapping
    ).select("raw", *columns)
    return {
        raw: values[0] if len(values) == 1 else tuple(values)
        for raw, *values in parsed_df.collect()
    }


def test_record_must_be_single_valid_json_object(spark):
    invalid_records = [
        *(
            "[]",
            "[{}]",
            "null",
            "7",
            '"text"',
            "plain text",
            '{"n": 1',
            '{"s": "cut',
            "{} {}",
            "{},{}",
            "{} x",
            "{}]",
        ),
        *(
            "{'n': 1}",
            "{n: 1}",
            '{"n": 1,}',
            '{"n": 01}',
            '{"x": NaN}',
            '{"s": "\\q"}',
            '{"s": "\t"}',
            "{/**/}",
        ),
        *(
            '{"other": [1,]}',
            '{"other": "\\q"}',
            '{"other": {"a"}}',
            '{}],"more":[{}',
            '{}],"_list":[{},{}',
        ),
    ]
    valid_records = [
        "{}",
        ' {"n": 1}\t\r',
        '{\n  "n": 1\n}',
        '{"_damage": 1, "_seal": 2, "_list": 3}',
    ]
    expected = dict.fromkeys(invalid_records, NOT_OBJECT) | dict.fromkeys(valid_records)
    assert parse_texts(spark, [*expected, "", " \t\r"], "reason") == expected


def test_numbers_may_be_quoted_but_must_fit_column_type(spark):
    expected = {
        '{"n": "-12", "small": 3, "x": "1e2"}': (-12, 3, 100.0, None, None),
        '{"n": 9223372036854775807, "x": 4}': (2**63 - 1, None, 4.0, None, None),
        '{"n": null}': (None, None, None, None, None),
        '{"n": 9223372036854775808}': (None, None, None, BAD_VALUE, "n"),
        '{"x": "3:41", "small": 2147483648}': (None, None, None, BAD_VALUE, "small"),
        '{"x": 1e999}': (None, None, None, BAD_VALUE, "x"),
        **{
            f'{{"n": {invalid}}}': (None, None, None, BAD_VALUE, "n")
            for invalid in ("1.0", "1e3", '""', "true", "[1]", "{}")
        },
    }
    assert (
        parse_texts(spark, expected, "n", "small", "x", "reason", "bad_key") == expected
    )


def test_text_columns_accept_any_json_type_and_preserve_literals(spark):
    expected = {
        '{"s": " \\u00e9\\"\\n "}': ' é"\n ',
        '{"s": ""}': "",
        '{"s": 0.00010}': "0.00010",
        '{"other": "a:1.5 \\" 2", "s": -1E2}': "-1E2",
        '{"s": 1e999}': "1e999",
        '{"s": "1.50", "x": 2.5}': "1.50",
        '{"s": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"s": true}': "true",
        '{"s": {"a": [1, "b"]}, "x": 2.5}': '{"a":[1,"b"]}',
        '{"s": {"a": 12345678901234567890.123, "b": "2.50"}}': '{"a":12345678901234567890.123,"b":"2.50"}',
        '{"s": [1e999, -0.10, 7]}': "[1e999,-0.10,7]",
        '{"s": "[1.50]", "x": 2.5}': "[1.50]",
        '{"S": "other case"}': None,
        '{"s": "first", "s": "last"}': "last",
        '{"s": "first", "s": null}': None,
    }
    assert parse_texts(spark, expected, "s") == expected


def test_long_string_is_not_truncated(spark):
    long_text = 'ab\\"1.5 ' * 100_000
    raw = f'{{"x": 1.5, "s": "1.{long_text}"}}'
    assert parse_texts(spark, [raw], "s") == {raw: json.loads(raw)["s"]}


def test_json_paths_match_only_at_specified_depth(spark):
    mapping = JsonMapping.by_paths(
        record(a=TEXT, b=TEXT, c=TEXT), ["$.o.p.q", "$.list[1]", "$['o.p']"]
    )
    expected = {
        '{"o": {"p": {"q": 4.10}}, "list": ["x", null], "o.p": "dotted"}': (
            "4.10",
            None,
            "dotted",
        ),
        '{"o": {"q": 1, "P": {"q": 2}}, "list": [1, [2]]}': (None, "[2]", None),
        '{"o": "{\\"p\\": {\\"q\\": 1}}", "list": "[1, 2]"}': (None, None, None),
        '{"o": [{"p": {"q": 1}}], "list": {"1": 2}}': (None, None, None),
        '{"o": {"p": 3}, "list": []}': (None, None, None),
        '{"o": 1, "o": {"p": {"q": 1, "q": 2}}, "list": [1, 2], "list": 3}': (
            "2",
            None,
            None,
        ),
    }
    assert parse_texts(spark, expected, "a", "b", "c", mapping=mapping) == expected


def test_keys_differing_in_case_can_map_to_different_columns(spark):
    mapping = JsonMapping.by_paths(record(a=TEXT, b=TEXT), ["$.id", "$.ID"])
    raw = '{"ID": "upper", "id": "lower"}'
    assert parse_texts(spark, [raw], "a", "b", mapping=mapping) == {
        raw: ("lower", "upper")
    }


@pytest.mark.parametrize(
    "paths",
    [["$.a", "$.b"], [], ["a"], ["$"], ["$[0]"], ["$.a[*]"], ["$..a"], ["$.a.b?"], [7]],
)
def test_mapping_rejects_invalid_paths_or_wrong_path_count(paths):
    with pytest.raises(ValueError):
        JsonMapping.by_paths(record(a=TEXT), paths)


def test_parsing_fuzzed_records_matches_stdlib_json(spark):
    rng = random.Random(5)
    valid_json = '{"n": 15, "skip": {"a": [1.5, "x\\"y", null]}, "s": "v\\\\", "more": [true, {}], "s": "1.5 w"}'
    texts = set()
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        texts.add(
            valid_json[:start]
            + rng.choice(["", *'{}[]",:\\ 0.e-'])
            + valid_json[start + rng.choice([0, 1, 1, 9]) :]
        )

    def parse_with_stdlib(text):
        try:
            parsed = json.loads(text, parse_int=str, parse_float=str)
        except ValueError:
            return NOT_OBJECT, None
        return (
            None if re.fullmatch("-?[0-9]+", str(parsed.get("n", 0))) else BAD_VALUE
        ), parsed.get("s")

    assert parse_texts(spark, texts, "reason", "s") == {
        text: parse_with_stdlib(text) for text in texts
    }


def test_explode_object_keys_reports_type_of_last_value_per_key(spark):
    raw = '{"a": 1, "A": "1", "\\u0062": "true", "c": false, "d": null, "e": {"f": 1}, "g": [], "a": "[x", "": -2.5}'
    keys_df = explode_object_keys(
        frame(spark, "raw string", [(raw,), ("[]",), (raw + "x",)])
    )
    assert collect_sorted_rows(keys_df, "json_key", "json_type") == [
        (None, None),
        ("", "number"),
        ("A", "string"),
        ("a", "string"),
        ("b", "string"),
        ("c", "boolean"),
        ("d", "null"),
        ("e", "object"),
        ("g", "array"),
    ]


def test_json_paths_match_reference_traversal_on_random_objects(spark):
    rng = random.Random(6)
    leaves = [None, True, -7, 0.0001, 2.5e-07, "", "1.50", '{"a": 1}', "[2]", 'é\\"']

    def generate_value(depth):
        kind = rng.choice(["object", "list", "leaf"]) if depth else "leaf"
        if kind == "object":
            return {
                key: generate_value(depth - 1)
                for key in rng.sample(["a", "A", "b", "a.b"], 3)
            }
        return (
            [generate_value(depth - 1) for _ in range(rng.randint(0, 3))]
            if kind == "list"
            else rng.choice(leaves)
        )

    def resolve_path(node, path):
        for step in path:
            if isinstance(step, int):
                node = (
                    node[step] if isinstance(node, list) and step < len(node) else None
                )
            else:
                node = node.get(step) if isinstance(node, dict) else None
        return node

    paths = ["$.a.b", "$.a.a.b", "$.a[0]", "$.a[1].b", "$.a.b[1]", "$.a[1][0]"]
    mapping = JsonMapping.by_paths(
        record(**{f"c{index}": TEXT for index in range(len(paths))}), paths
    )
    texts = {
        json.dumps(
            {"b": generate_value(2), "a": generate_value(3), "A": generate_value(2)}
        )
        for _ in range(2000)
    }
    for raw, values in parse_texts(
        spark, texts, *mapping.schema.names, mapping=mapping
    ).items():
        for actual, path in zip(values, mapping.paths, strict=True):
            expected = resolve_path(json.loads(raw), path)
            if isinstance(expected, dict | list):
                assert actual and json.loads(actual) == expected, (raw, path)
            else:
                assert actual == (
                    expected
                    if isinstance(expected, str | None)
                    else json.dumps(expected)
                ), (raw, path)


def test_only_noncanonical_floats_are_reparsed_and_all_digits_are_preserved(spark):
    canonical = [
        "13.37091",
        "-128.58853",
        "0.001",
        "0.0",
        "-0.0",
        "7.0",
        "9999999.99999999",
    ]
    noncanonical = [
        "1.50",
        "7.00",
        "0.0001",
        "10000000.5",
        "1e2",
        "1.5E3",
        "0.12345678901234567890",
    ]
    expected = {
        f'{{"x": 198.6383, "s": {number}}}': number
        for number in canonical + noncanonical
    }
    records_df = frame(spark, "raw string, sent string", expected.items())
    parsed_df = records_df.selectExpr("*", "from_json(raw, 's string').s AS text")
    assert collect_sorted_rows(
        parsed_df.filter(may_have_reformatted_float(parsed_df.text, parsed_df.raw)),
        "sent",
    ) == sorted(zip(noncanonical))

    rng = random.Random(1)
    numbers = (
        f"{rng.uniform(-1, 1) * 10 ** rng.randint(-5, 9):.{rng.randint(1, 10)}f}"
        for _ in range(3000)
    )
    expected |= {
        f'{{"other": "{float(number)}", "s": {number}}}': number for number in numbers
    }
    assert parse_texts(spark, expected, "s") == expected
