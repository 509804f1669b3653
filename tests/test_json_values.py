"""Tests for JSON validation and typed accessors. The malformed JSON inputs are synthetic."""

import random

from pyspark.sql.functions import array

from paged_events.functions import exact_json
from paged_events.functions.json_values import with_json, with_json_validity
from tests.helpers import make_df, json_value, collect_tuples


def read(spark, texts, accessor):
    parsed_df, value = with_json(
        make_df(spark, "text string", [(text,) for text in texts]), "text"
    )
    return dict(
        collect_tuples(parsed_df.select("text", accessor(value).alias("result")))
    )


def test_valid_json_requires_exactly_one_complete_value(spark):
    valid = ['{"a":1}', " [1, 2]\n", "null", '"text"', "-1.5e3", '{"a":1,"a":2}']
    invalid = [
        None,
        "",
        " ",
        "1,2",
        "404 not found",
        '{"a":1}{"b":2}',
        '{"a":1}] x',
        "[1,]",
        "NaN",
        "{'a':1}",
        "01",
    ]
    input_df = make_df(spark, "text string", [(text,) for text in valid + invalid])
    validity_by_text = dict(
        collect_tuples(with_json_validity(input_df, array("text"), "verdict"))
    )
    assert validity_by_text == {text: text in valid for text in valid + invalid}


def test_type_names(spark):
    expected = {
        "{}": "object",
        '{"_":"x"}': "object",
        "[]": "array",
        '[1,"x",null]': "array",
        '"true"': "string",
        '"{}"': "string",
        '""': "string",
        "0": "number",
        "1e400": "number",
        "false": "boolean",
        "null": "null",
        "nul": None,
    }
    assert read(spark, expected, lambda value: value.type_name()) == expected


def test_accessors_do_not_coerce_types(spark):
    texts = ['"7"', "7", "true", "null", "[7]"]
    assert read(spark, texts, lambda value: value.string()) == dict.fromkeys(texts) | {
        '"7"': "7"
    }
    assert read(spark, texts, lambda value: value.number()) == dict.fromkeys(texts) | {
        "7": 7.0
    }


def test_floor_is_exact_across_int64_range(spark):
    expected = {
        "1.9": 1,
        "-1.1": -2,
        "-1e-30": -1,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.5": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e30": None,
        "1e400": None,
        '"5"': None,
    }
    assert read(spark, expected, lambda value: value.floored()) == expected


def test_duplicate_keys_resolve_to_last_value(spark):
    text = '{"a":{"b":"first"},"a":{"b":"second","b":"third"}}'
    assert read(spark, [text], lambda value: value["a"]["b"].string()) == {
        text: "third"
    }


def test_whole_number_rejects_fractions_regardless_of_magnitude(spark):
    expected = {
        "7.0": 7,
        "1e3": 1000,
        "9007199254740993": 2**53 + 1,
        "9007199254740993.5": None,
        "1.5": None,
    }
    assert read(spark, expected, lambda value: value.whole_number()) == expected


def test_canonical_json_is_equal_iff_values_are_equal():
    rng = random.Random(1)
    texts = [
        "0",
        "-0.0",
        "0e0",
        "-0e0",
        '"1.0"',
        '"1"',
        '"1.0E7"',
        '"10000000"',
        str(2**53),
        str(2**53 + 1),
    ]
    for _ in range(100):
        mantissa = rng.choice([1, -1, 25, 1005, -1769802125])
        exponent = rng.randrange(-12, 22)
        decimal_text = (
            str(mantissa * 10**exponent)
            if exponent >= 0
            else f"{mantissa * 10.0**exponent:.{-exponent}f}"
        )
        texts += [decimal_text, f"{mantissa}e{exponent}"]
    texts = [
        template % text
        for text in texts
        for template in ('{"é":[%s],"a":"-1.0"}', '{ "a":"-1.0", "\\u00e9": [ %s ] }')
    ]

    canonical = {
        text: exact_json.canonicalize(exact_json.parse(text)) for text in texts
    }
    assert all(
        json_value(text) == json_value(canonical_text)
        for text, canonical_text in canonical.items()
    )
    assert len(set(canonical.values())) == len(set(map(json_value, texts)))
