"""Strict parsing of JSON string columns.

Spark's JSON functions are too lenient for documents that control data deletion: they accept
single quotes and trailing text, handle duplicate keys inconsistently, and cannot distinguish the
array ``[1]`` from the string ``"[1]"``. They also fail on deep nesting, long keys and long strings.
This module parses with regular expressions and array aggregation instead, and uses Spark's parser only
to unescape short chunks of a string. All patterns use possessive quantifiers to prevent backtracking.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    concat,
    concat_ws,
    expr,
    get,
    get_json_object,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

# RFC 8259 tokens. A string's closing quote is captured only if its content is valid.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+("?)'
_BARE_SCALAR_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
)
_SKELETON_PATTERN = r'\A[ \t\r\n]*+[\[{](?:[\[\]{},:0 \t\r\n]++|"")*+\z'

# An outline encodes a scalar or empty container as "0", an opening brace and its first key as "(", and
# a comma and the following key as ";". The pattern only validates which symbols may be adjacent.
_OUTLINE_REPLACEMENTS = [
    ('{"":', "("),
    (',"":', ";"),
    ('""', "0"),
    ("{}", "0"),
    ("[]", "0"),
]
_OUTLINE_PATTERN = r"\A[\[(]*+0[\]}]*+(?:[,;][\[(]*+0[\]}]*+)*+\z"

# Maximum nesting depth supported by ``member``.
_REGEX_NESTING_DEPTH = 2

# Patterns for already validated documents: a quoted string, a segment without structural brackets, and
# a chunk of string content that never splits an escape sequence or a surrogate pair.
_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NON_BRACKET_PATTERN = rf'{_QUOTED_STRING_PATTERN}|[^\[\]{{}}"]++'
_STRING_CHUNK_PATTERN = (
    r"(?:[^\\]|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\.){1,10000}+"
)


def _replaced(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _update_bracket_stack(stack: Column, bracket: Column) -> Column:
    matches_top = concat(left(stack, lit(1)), bracket).isin("[]", "(}")
    return when(matches_top, substr(stack, lit(2))).otherwise(concat(bracket, stack))


def is_json_container(text: Column) -> Column:
    """Check whether ``text`` is exactly one RFC 8259 object or array, of any length and depth. False for null.

    The text is reduced to an outline. Each separator is then replaced by a closing and an opening bracket
    of the container type it belongs to, so the document is valid if the resulting brackets are balanced.
    """
    skeleton = regexp_replace(
        regexp_replace(text, _STRING_PATTERN, '"$1'), _BARE_SCALAR_PATTERN, " 0 "
    )
    minified = translate(regexp_extract(skeleton, _SKELETON_PATTERN, 0), " \t\r\n", "")
    outline = regexp_extract_all(
        _replaced(minified, _OUTLINE_REPLACEMENTS), lit(_OUTLINE_PATTERN), 0
    )
    brackets = _replaced(
        get(outline, 0), [("0", ""), (",", "]["), (";", "}("), ("[]", ""), ("(}", "")]
    )
    return aggregate(split(brackets, ""), lit(""), _update_bracket_stack).eqNullSafe("")


def json_root(text: Column) -> Column:
    """Return the document's root node, or null if the document is not a valid object or array.

    A node, as taken by the functions below, is the raw JSON text of a value, so numbers keep their
    original formatting. ``member`` supports two levels of nesting; deeper containers are emptied.
    """

    def append_within_depth(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + when(segment.isin("[", "{"), 1).when(
            segment.isin("]", "}"), -1
        ).otherwise(0)
        retained_segment = when(
            least(acc["depth"], depth) <= _REGEX_NESTING_DEPTH, segment
        )
        return struct(
            depth.alias("depth"),
            concat_ws("", acc["text"], retained_segment).alias("text"),
        )

    segments = regexp_extract_all(
        text, lit(rf"[\[\]{{}}]|(?:{_NON_BRACKET_PATTERN})++"), 0
    )
    pruned = aggregate(
        segments, expr("struct(0 AS depth, '' AS text)"), append_within_depth
    )
    return when(is_json_container(text), btrim(pruned["text"], lit(" \t\r\n")))


def _build_container_pattern(max_depth: int) -> str:
    """Build a regex that matches a valid object or array nested at most ``max_depth`` levels deep."""
    nested_pattern = (
        f"|{_build_container_pattern(max_depth - 1)}" if max_depth > 1 else ""
    )
    return rf"[\[{{](?:{_NON_BRACKET_PATTERN}{nested_pattern})*+[\]}}]"


def member(node: Column, key: str) -> Column:
    """Return the node for the first occurrence of ``key`` in an object, or null if absent. Case-sensitive.

    ``key`` must contain only ASCII letters, digits and underscores. These may be escaped in the document.
    """
    if not re.fullmatch(r"\w+", key, re.ASCII):
        raise ValueError(f"cannot look for the key {key!r}")
    key_pattern = (
        '"' + "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key) + '"'
    )
    value_pattern = rf"(?:{_QUOTED_STRING_PATTERN}|{_build_container_pattern(_REGEX_NESTING_DEPTH)}|[\w.+-]++)"
    skip_pattern = rf"(?:(?!{key_pattern}){_QUOTED_STRING_PATTERN}\s*+:\s*+{value_pattern}\s*+,\s*+)*+"
    return get(
        regexp_extract_all(
            node,
            lit(rf"\A\{{\s*+{skip_pattern}{key_pattern}\s*+:\s*+({value_pattern})"),
            1,
        ),
        0,
    )


def is_container(node: Column) -> Column:
    """Check whether the node is an object or array. False for a missing node."""
    return substring(node, 1, 1).isin("{", "[").eqNullSafe(True)


def has_value(node: Column) -> Column:
    """Check whether the node exists and is not JSON null."""
    return (node != "null").eqNullSafe(True)


def scalar_text(node: Column) -> Column:
    """Return the unescaped value of a string or the raw text of a number or boolean; null otherwise."""
    chunks = regexp_extract_all(
        substr(node, lit(2), length(node) - 2), lit(_STRING_CHUNK_PATTERN), 0
    )
    unescaped = transform(
        chunks,
        lambda chunk: get_json_object(concat(lit('["'), chunk, lit('"]')), "$[0]"),
    )
    return when(node.startswith('"'), array_join(unescaped, "")).when(
        has_value(node) & ~is_container(node), node
    )


def whole_number(node: Column) -> Column:
    """Parse a 32-bit integer from a JSON number or string written in plain digits; null otherwise."""
    return regexp_extract(scalar_text(node), r"\A *+([+-]?[0-9]++) *+\z", 1).try_cast(
        "int"
    )
