import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ebbline.functions import json_text
from tests.support import frame

# The malformed documents in this file are synthetic test data.
VALID_JSON = [
    "{}",
    "[]",
    ' \t{"a": 1, "a": 2}\r\n',
    '[1e-3, -0.5, "\\u00e9\\"", null, true]',
    '["履歴😀"]',
]
INVALID_JSON = [
    *[
        "",
        " ",
        "1",
        '"text"',
        "true",
        "null",
        "{",
        '{"a": 1',
        '{"a": "b',
        "[1,]",
        '{"a": 1,}',
    ],
    *[
        "{'a': 1}",
        "{a: 1}",
        "{1: 2}",
        "[01]",
        "[1.]",
        "[+1]",
        "[NaN]",
        "[True]",
        "[1 2]",
        '["a" "b"]',
    ],
    *[
        '["\\q"]',
        '["\\u12"]',
        '["a\nb"]',
        "{} x",
        "{}}",
        "{}]",
        "{},{}",
        "[0],[0",
        "[],1",
        "[]1",
        "\f[]",
    ],
    *[
        '{"a": 1, 2}',
        '[1, "a": 2]',
        '{"a"}',
        '{"a":}',
        "[[1], [2]",
        '{"a": [1}]',
        "[][]",
        "[(0}]",
        '["a\n"b\n]',
    ],
]

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)


def verdicts(spark, texts):
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", json_text.is_json_container(col("text"))).collect())


def reference_is_container(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(
            json.loads(text, parse_constant=reject_constant), (dict, list)
        )
    except ValueError:
        return False


def test_accepts_only_single_well_formed_object_or_array(spark):
    expected = dict.fromkeys(VALID_JSON, True) | dict.fromkeys(
        [*INVALID_JSON, None], False
    )
    assert verdicts(spark, expected) == expected


def test_validates_large_documents_in_full(spark):
    document = json.dumps(
        {"quotes": '"' * 200_000, "numbers": list(range(50_000)), "big": 10**2000}
    )
    assert list(
        verdicts(spark, [document, document[:-1], document[:300_000]]).values()
    ) == [True, False, False]


def test_validates_deeply_nested_documents(spark):
    nested = '[{"a":' * 2500 + "1" + "}]" * 2500
    mismatched = nested.replace("1}]", "1]}")
    assert list(
        verdicts(spark, [nested, nested[:-1], mismatched, nested + "]"]).values()
    ) == [True, False, False, False]


def test_extracts_members_despite_deep_nesting_and_long_keys(spark):
    nested = "[" * 5000 + '"]"' + "]" * 5000
    long_text = "k" * 60_000
    text = f'{{"{long_text}": {nested}, "a": {{"x": {nested}, "{long_text}" : 1, "b": "{long_text}"}}}}'
    section = json_text.member(json_text.json_root(col("text")), "a")
    nested_node, long_node = (json_text.member(section, key) for key in "xb")
    columns = json_text.is_container(nested_node), json_text.scalar_text(long_node)
    assert tuple(frame(spark, "text string", [(text,)]).select(*columns).first()) == (
        True,
        long_text,
    )


def test_unescapes_long_strings_in_full(spark):
    value = "".join("x" * length + "😀\\u\n" for length in range(9990, 10_001))
    node = json_text.member(json_text.json_root(col("text")), "k")
    df = frame(spark, "text string", [(json.dumps({"k": value}),)])
    assert df.select(json_text.scalar_text(node)).first()[0] == value


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(json_values, min_size=5, max_size=20), st.integers())
def test_matches_python_json_parser_on_mutated_documents(spark, values, seed):
    rng = random.Random(seed)
    texts = [json.dumps([value], ensure_ascii=rng.random() < 0.5) for value in values]
    for text in list(texts) * 30:
        position = rng.randrange(len(text))
        mutation = rng.choice([*"{}[],:\"\\ 0-.e'\n", ""])
        texts.append(text[:position] + mutation + text[position + rng.randrange(2) :])
    assert verdicts(spark, texts) == {
        text: reference_is_container(text) for text in texts
    }


def test_members_preserve_json_type_and_literal_text(spark):
    expected = {
        '{"k": " a\\n\\"b| "}': (' a\n"b| ', None, False, True),
        '{"k": ""}': ("", None, False, True),
        '{"k": "[1]"}': ("[1]", None, False, True),
        '{"k": "null"}': ("null", None, False, True),
        '{"k": [1]}': (None, None, True, True),
        '{"k": 1.50}': ("1.50", None, False, True),
        '{"k": 9e1}': ("9e1", None, False, True),
        '{"k": true}': ("true", None, False, True),
        '{"k": " +90 "}': (" +90 ", 90, False, True),
        '{"k": "90\\n"}': ("90\n", None, False, True),
        '{"k": -2147483648}': ("-2147483648", -(2**31), False, True),
        '{"k": 2147483648}': ("2147483648", None, False, True),
        '{"k": 1, "k": 2}': ("1", 1, False, True),
        '{"k": null, "k": 2}': (None, None, False, False),
        '{"\\u006b": 3}': ("3", 3, False, True),
        '{"K": 1, "x": {"k": 1}}': (None, None, False, False),
        '[{"k": 1}]': (None, None, False, False),
        '{"k": 1} x': (None, None, False, False),
    }
    node = json_text.member(json_text.json_root(col("text")), "k")
    accessors = (
        json_text.scalar_text,
        json_text.whole_number,
        json_text.is_container,
        json_text.has_value,
    )
    df = frame(spark, "text string", [(text,) for text in expected])
    actual = df.select("text", *[accessor(node) for accessor in accessors]).collect()
    assert {row[0]: row[1:] for row in actual} == expected
