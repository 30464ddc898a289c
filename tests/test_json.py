"""Compare the JSON expressions with Python's parser on generated and corrupted documents."""

import json
from itertools import product

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlytics.functions.json import (
    parse_flat_object,
    with_json_object,
    explode_key_types,
)
from matchlytics.functions.nesting import LEVELS_PER_BAND
from matchlytics.functions.text import split_list_items, parse_items, parse_long
from matchlytics.operators.cleaning import validate_events
from matchlytics.schemas import LONG, TEXT, build_schema
from tests.comparison import assert_same_rows
from tests.events import make_df

INVALID = object()
TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    type(None): "null",
    object: "invalid",
}
EDGE_CASE_TEXTS = [
    "",
    '{"a": 1, "a": "last"}',
    '{"a": {"b": 1, "b": "\\n"}}',
    '{"a": "{\\"b\\": 1}"}',
    '{"a": 1}]',
    '{"a": 1}}',
    '{"a": 1},{"b": 2}]',
    '{"a": [1',
    '{"a": {{}, "b": 1}',
    '{"a": "tab\tinside", "b": 1}',
    '{"b": "tab\tinside", "a": 1}',
    '{"a": "\\x", "b": 1}',
    '1, "a": 2',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1},{"_end_of_text":""}]} junk',
    '{}],"items":[{"a": 1}',
    '{"a": 1e400}',
    '{"a": [-1E+400, "1e400", 1.10], "b": "\\"1.10"}',
    '{"a": 1.10, 2.5: 1}',
    '{"a": 1.e5}',
    '{"a": "a\\ud83d"}',
    '{"a": {"\\ude00": ["\\\\ud83d", "\\ud83d\\ude00\\ud83d", "\\u00e9\\n"]}}',
    '{"a": "\\ud83"}',
    '{"a": ' + "7" * 1200 + "}",
    json.dumps({"k" * 60_000: 1, "a": {"\n" * 60_000: [1.5], "": "v" * 60_000}}),
    json.dumps({"a": "long \\ text " * 20_000}),
]

words = st.text("ab\"'\\{}[],: é1", max_size=5)
values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.sampled_from([0.5, 1e30])
    | words,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(words, inner, max_size=2),
    max_leaves=3,
)
documents = (values | st.fixed_dictionaries({"a": values, "b": values})).map(json.dumps)


def with_corruptions(texts):
    for text in texts:
        yield text
        for i in range(len(text)):
            yield from (text[:i], text[:i] + text[i + 1 :], text[: i + 1] + text[i:])


def parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return INVALID


def make_text_df(spark, texts):
    return make_df(spark, enumerate(texts), build_schema(n=LONG, text=TEXT))


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(documents, min_size=40, max_size=40))
def test_objects_values_and_key_types_match_python_parser(spark, generated_texts):
    assert_matches_python_json(
        spark, [*EDGE_CASE_TEXTS, *with_corruptions(generated_texts)]
    )


def test_deeply_nested_values_are_parsed_and_validated_at_every_level(spark):
    valid = ['[1.10, "]\\"\\\\", {"é\\ud83d":\t[]}]', "7" * 1200]
    malformed = [
        "1,",
        "[1}",
        "[",
        "]",
        '{"k"}',
        "1[]",
        "[][]",
        '"\t"',
        '"\\x"',
        '"',
        "tru",
    ]
    texts = []
    for depth, inner in product(
        [LEVELS_PER_BAND - 2, LEVELS_PER_BAND - 1, 997, 1001], valid + malformed
    ):
        arrays = "[" * depth + inner + "]" * depth
        objects = '{"k":' * depth + inner + "}" * depth
        texts += [
            arrays,
            f'{{"a": [{objects}, {arrays}]}}',
            f'{{"b": {objects}, "a": "1"}}',
        ]
    assert_matches_python_json(spark, texts)


def test_value_nested_100k_levels_deep_is_preserved(spark):
    value = '[{"k": ' * 50_000 + "null" + "}]" * 50_000
    df = make_text_df(spark, [f'{{"a": {value}}}'])
    (row,) = with_json_object(df, "doc", F.col("text"), build_schema(a=TEXT)).collect()
    assert row.doc.a.replace(" ", "") == value.replace(" ", "")


def assert_matches_python_json(spark, texts):
    parsed = [parse_strict_json(text) for text in texts]
    df = make_text_df(spark, texts)

    objects_df = with_json_object(
        df, "doc", F.col("text"), build_schema(a=TEXT), as_json=["a"]
    )
    actual = objects_df.dropna(subset="doc").select("n", "doc.a").collect()
    assert {texts[n]: json.loads(value or "null") for n, value in actual} == {
        text: doc.get("a") for text, doc in zip(texts, parsed) if isinstance(doc, dict)
    }

    assert_same_rows(
        explode_key_types(df, F.col("text")).drop("n"),
        [
            (text, key, TYPE_NAMES[type(value)])
            for text, doc in zip(texts, parsed)
            for key, value in (
                doc.items() if doc and isinstance(doc, dict) else [(None, doc)]
            )
        ],
    )


def test_flat_object_fast_path_matches_python_parser(spark):
    supported = [
        '{"a": "x", "n": 1.50, "b": "a"}',
        '{"n": -0, "a": "first", "ba": "{n: 1}, a", "a": "", "n": 2e-3}',
        '{"b": "a", ": ": ", "}',
    ]
    unsupported = [
        '{"n": "1"}',
        '{"a": "x", "a": 1}',
        '{"a": "\\n"}',
        '{"a": "x"}\n]',
        '{"n": 01}',
    ]
    texts = [*EDGE_CASE_TEXTS, *with_corruptions(supported + unsupported)]
    parsed_df = make_text_df(spark, texts).select(
        "text", parse_flat_object("text", ["a", "n"], ["n"])
    )
    actual = dict(parsed_df.toDF("text", "doc").dropna().collect())
    assert actual.keys() >= set(supported) and not actual.keys() & set(unsupported)
    for text, doc in actual.items():
        expected = json.loads(text, parse_int=str, parse_float=str)
        assert doc == (expected.get("a"), expected.get("n"))


def test_numbers_preserve_original_format_and_range(spark):
    numbers = ["1.10", "1e3", "-0", "1.0", "0.5", "0.50", "12345678901234567890123"]
    df = make_text_df(spark, [f'{{"a": {number}}}' for number in numbers])
    parsed_df = with_json_object(df, "doc", F.col("text"), build_schema(a=TEXT)).select(
        "n", "doc.a"
    )
    assert_same_rows(parsed_df, enumerate(numbers))

    payload = '{"opponent_id": 1.10, "outcome": 1e400}'
    finish_events = [
        (n, 0, "match_finish", user, payload) for n, user in enumerate(["1.10", "1.1"])
    ]
    valid_df = validate_events(make_df(spark, finish_events)).select(
        "user_id", "opponent_id", "outcome"
    )
    assert valid_df.collect() == [("1.1", "1.10", float("inf"))]


def test_parse_long_accepts_only_64_bit_integers(spark):
    expected = {"7": 7, "-7": -7, "007": 7, str(2**63 - 1): 2**63 - 1, str(2**63): None}
    expected |= dict.fromkeys(["7.0", "1e3", " 7", "7\n", "", "-", "٧", None])
    parsed_df = make_text_df(spark, expected).select("text", parse_long(F.col("text")))
    assert dict(parsed_df.collect()) == expected


def test_list_splitting_is_consistent_between_spark_and_python(spark):
    texts = [None, "", " , ", "a,a", "\tb , a ,,c d", "a;b", "\x1fa\n"]
    split_df = make_text_df(spark, texts).select(
        "text", F.sort_array(split_list_items(F.col("text")))
    )
    assert dict(split_df.collect()) == {text: parse_items(text) for text in texts}
    assert parse_items(texts[4]) == ["a", "b", "c d"]
