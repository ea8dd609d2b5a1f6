"""Simplify valid JSON objects that exceed the limits of Spark's JSON parser so that it can read them."""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    octet_length,
    regexp_count,
    when,
)

# The parser allows 1,000 nesting levels, 1,000-digit numbers and 50,000-character keys. These leave a safety margin.
_MAX_SAFE_DEPTH = _SAFE_DIGITS = 900
_MAX_SAFE_LENGTH = 50_000

_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<text>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        | (?P<plain>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
        | (?P<mark>.)
    )""",
    re.VERBOSE | re.DOTALL,
)


def simplify_if_oversized(body: Column) -> Column:
    """Apply `simplify_json` to bodies that may exceed a parser limit. Only those bodies are sent to the Python UDF."""

    @arrow_udf("string")
    def simplify_json_udf(bodies: pa.Array) -> pa.Array:
        if bodies.null_count == len(bodies):
            return bodies
        return pa.array(
            [text and simplify_json(text) for text in bodies.to_pylist()], pa.string()
        )

    may_exceed_depth = regexp_count(body, lit(r"[\[{]")) > _MAX_SAFE_DEPTH
    may_exceed_length = (octet_length(body) > _MAX_SAFE_LENGTH) | body.rlike(
        f"(?<![0-9])[0-9]{{{_SAFE_DIGITS // 3}}}"
    )
    is_oversized = (octet_length(body) > _MAX_SAFE_DEPTH) & (
        may_exceed_depth | may_exceed_length
    )
    return coalesce(simplify_json_udf(when(is_oversized, body)), body)


def simplify_json(text: str) -> str:
    """Empty nested containers, blank long keys and quote long numbers. Return "" if `text` is not a valid JSON object."""
    output_tokens = []
    bracket_stack = []
    expected = {"{"}
    for match in _TOKEN_PATTERN.finditer(text.rstrip(" \t\n\r")):
        token_type = match.lastgroup
        token = match[match.lastgroup]
        depth = len(bracket_stack)
        if token_type == "text" and "name" in expected:
            token = token if len(token) < _MAX_SAFE_LENGTH else '""'
            expected = {":"}
        elif token_type != "mark" and "value" in expected:
            is_long_number = token_type == "plain" and len(token) > _SAFE_DIGITS
            token = f'"{token}"' if is_long_number else token
            expected = {",", bracket_stack[-1]}
        elif token in "{[" and expected & {token, "value"}:
            bracket_stack.append("}" if token == "{" else "]")
            expected = {"name" if token == "{" else "value", bracket_stack[-1]}
        elif token in "}]" and token in expected:
            bracket_stack.pop()
            depth = len(bracket_stack)
            expected = {",", bracket_stack[-1]} if bracket_stack else set()
        elif token in expected:
            expected = {"name" if token + bracket_stack[-1] == ",}" else "value"}
        else:
            return ""
        if depth <= 1:
            output_tokens.append(token)
    return "" if expected else "".join(output_tokens)
