"""Fuzz the parsers with randomly mutated synthetic input and compare them with Python's standard library."""

import csv
import json
import math
import random
import re

from tests.awkward_tables import make_card_line, make_request_body
from tests.support import at, create_table_df
from tillwatch.policy import FEATURES
from tillwatch.sources import card_csv
from tillwatch.sources.requests import (
    INTEGER_FIELDS,
    parse_requests,
    explode_request_problems,
)

N_CASES = 6000


def mutate_text(rng: random.Random, text: str, tokens: list[str]) -> str:
    for _ in range(rng.randrange(1, 3)):
        position = rng.choice([0, len(text), *rng.choices(range(len(text)), k=18)])
        text = (
            text[:position]
            + rng.choice(tokens)
            + text[position + rng.choice([0, 0, 1, 3]) :]
        )
    return text


def number(text: str) -> float | None:
    numeric_match = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    )
    return float(text) if numeric_match and math.isfinite(float(text)) else None


def reference_request_errors(body: str) -> dict[str, str]:
    try:
        # Keep numbers as strings. int() rejects NaN and Infinity, which are not valid in strict JSON.
        fields = json.loads(body, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return {"body": "malformed"}
    errors = {}
    for name in FEATURES:
        if (raw_value := fields.get(name)) is None:
            errors[name] = "missing"
        elif not isinstance(raw_value, str) or number(raw_value) is None:
            errors[name] = "not_a_number"
        elif name in INTEGER_FIELDS and not number(raw_value).is_integer():
            errors[name] = "not_whole"
    return errors


def reference_parse_card_line(line: str) -> list[float | None] | None:
    try:
        (fields,) = csv.reader([re.sub(" *, *", ",", line.strip(" "))], strict=True)
    except csv.Error:
        return None
    fields = [field.strip(" ") for field in fields]
    if len(fields) != len(card_csv.FIELDS) or any(
        field and number(field) is None for field in fields
    ):
        return None
    time, *features, amount, label = map(number, fields)
    return (
        [amount, label, *features]
        if time is not None and 0 <= time <= 1e9 and label in (0, 1)
        else None
    )


def test_request_validation_errors_match_reference(spark):
    rng = random.Random(10)
    tokens = [*'{}[]":,.-+e0 \n\t\\/\x00\x0c\xa0é', "", "null", "true", "NaN", "1e999"]
    tokens += ['"hour":1,', "\\u0033", "\\ud800"]
    seed_inputs = [
        make_request_body(),
        make_request_body(amount="12", hour="3.0"),
        make_request_body(x={"a": [1, None]}, _seal="0"),
    ]
    bodies = [mutate_text(rng, rng.choice(seed_inputs), tokens) for _ in range(N_CASES)]
    requests_df = create_table_df(
        spark, "score_requests", [(i, at(), body) for i, body in enumerate(bodies)]
    )
    actual = {
        (bodies[i], *error)
        for i, *error in explode_request_problems(parse_requests(requests_df)).collect()
    }
    assert actual == {
        (body, *error)
        for body in bodies
        for error in reference_request_errors(body).items()
    }


def test_card_csv_parser_matches_reference(spark):
    rng = random.Random(11)
    tokens = [*'",.-+eE07 \t\\#dfx٣', "", '""', "NaN", "e999"]
    seed_inputs = [
        make_card_line(),
        make_card_line(measure='"-1.5"', label='"1"'),
        make_card_line(time=" 1e+05 ", measure=""),
    ]
    lines = [mutate_text(rng, rng.choice(seed_inputs), tokens) for _ in range(N_CASES)]
    parsed_df = card_csv.parse_lines(
        create_table_df(
            spark, "card_file", [(i, "a.csv", line) for i, line in enumerate(lines)]
        )
    )
    actual = {
        lines[row.txn_id]: list(row[3:])
        for row in card_csv.transactions(parsed_df).collect()
    }
    assert actual == {
        line: values for line in lines if (values := reference_parse_card_line(line))
    }
