"""Edge-case input tables. All rows, including the malformed ones, are synthetic test data."""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import at, write_table
from tillwatch.policy import FEATURES
from tillwatch.sources.card_csv import FIELDS

NAN, INF = float("nan"), float("inf")
HOT_CARD, HOT_TXN = 7, 11
N_TXNS = 1500

SAVED_MODEL = [
    ("intercept", 1.0, 0.0, 1.0, -1.0),
    ("retired_feature", 3.0, 1.0, 4.0, 0.5),
    ("amount", 20.0, 40.0, 90.0, 0.6),
    ("log_amount", 3.0, 3.0, 1.0, 0.7),
    ("hour", 14.0, 13.0, 5.0, -0.4),
    ("spend_prior", 30.0, 400.0, 20000.0, 0.1),
    ("count_prior", 1.0, 10.0, 600.0, 0.2),
    ("txns_prior_lifetime", 30.0, 600.0, 40000.0, 0.05),
]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(5)
    txns = make_skewed_txns(rng)
    tables = {
        "txns": txns,
        "txn_feed": _make_feed(rng, txns),
        "card_file": _make_card_lines(rng),
        "label_feedback": _make_feedback(rng, txns),
        "holdout_scores": _make_holdout(rng),
        "prediction_log": _make_predictions(rng, txns),
        "model_releases": [
            ("first", None, at(), 0.5, 0.5, 0.2),
            ("second", "first", at(days=9), 0.42, 0.1, 0.3),
            ("orphan", "unregistered", at(days=20), 0.3, 0.2, 0.1),
            ("idle", "second", at(days=120), 0.4, 0.3, 0.1),
        ],
        "saved_model": SAVED_MODEL,
        "score_requests": _make_requests(rng),
        "service_log": _make_calls(rng),
        "run_log": _make_run_entries(rng),
    }
    for name, records in tables.items():
        write_table(data_dir, name, rng.sample(records, len(records)))


def make_skewed_txns(rng: random.Random, n_rows: int = N_TXNS) -> list[tuple]:
    """Generate skewed transactions: half on one hot card, and half of those at two timestamps exactly a day apart."""
    txn_ids = rng.sample(range(-n_rows // 2, n_rows - n_rows // 2), n_rows)
    return [(txn_id, *_make_payment(rng)) for txn_id in txn_ids]


def make_card_line(time="10", amount="12.5", label="0", measure="0.25") -> str:
    return ",".join([time, *[measure] * 28, amount, label])


def make_request_body(**overrides) -> str:
    return json.dumps(
        dict(zip(FEATURES, (950.0, 6.86, 3, 40.0, 2, 9), strict=True)) | overrides
    )


def _make_payment(rng: random.Random) -> tuple:
    card_id = rng.choice(
        [HOT_CARD, HOT_CARD, HOT_CARD, -3, rng.randrange(40), rng.randrange(400)]
    )
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 999_999]))
    if card_id == HOT_CARD and rng.random() < 0.5:
        # 02:30 on 8 March falls in the DST gap in New York, the test session's time zone.
        ts = at(days=rng.choice([65, 66]), hours=2, minutes=30)
    elif rng.random() < 0.5:
        ts = (
            at(
                days=rng.choice([30, 31, 64, 65, 66, 67, 92, 93]),
                hours=rng.choice([0, 1, 2.5, 23]),
            )
            + jitter
        )
    else:
        ts = at(days=rng.uniform(0, 120))
    if rng.random() < 0.005:
        ts -= timedelta(days=25_000)
    amount = rng.choice(
        [
            None,
            NAN,
            INF,
            -INF,
            0.0,
            -1.0,
            -20.5,
            1e9,
            *[rng.randrange(1, 30_000) / 100] * 40,
        ]
    )
    label = rng.choice([None, 2, -1, 1, 1, *[0] * 15])
    arrival_delay = (
        timedelta(hours=rng.choice([0, 0, 0, 0, 0.001, 1, 24, 48, 200, -1])) + jitter
    )
    return card_id, ts, amount, label, max(ts + arrival_delay, at())


def _with_duplicates(rng: random.Random, records: list[tuple]) -> list[tuple]:
    return (
        records
        + rng.sample(records, len(records) // 10)
        + records[:1] * (len(records) // 2)
    )


def _make_feed(rng: random.Random, txns: list[tuple]) -> list[tuple]:
    records = []
    for delivery_id in range(120):
        row = list(rng.choice(txns))
        if rng.random() < 0.7:
            row[1:] = _make_payment(rng)
        if rng.random() < 0.5:
            row[0] = rng.choice([HOT_TXN, N_TXNS + rng.randrange(40)])
        if rng.random() < 0.2:
            row[rng.randrange(5)] = None
        records.append((delivery_id, *row[:5], at(days=121 + rng.randrange(3))))
    return _with_duplicates(rng, records)


def _make_card_lines(rng: random.Random) -> list[tuple]:
    lines = [
        ",".join(f'"{name}"' for name in FIELDS),
        ",".join(FIELDS),
        "",
        "   ",
        "5,1",
        make_card_line() + ",9",
    ]
    lines += [make_card_line() * 200, make_card_line(amount='"1,5"'), "," * 30]
    lines += [
        make_card_line(time=value)
        for value in ("", "-1", "0", "1e9", "1000000001", "1e+05", "0.0000014", "noon")
    ]
    lines += [
        make_card_line(label=value)
        for value in ("", "2", '"1"', "1.0", " 1 ", "0.5", "yes", "-0")
    ]
    numeric_edge_cases = ["", '""', " ", '" 7 "', ' "7" ', ".5", "5.", "+5", "-3"]
    numeric_edge_cases += ["NaN", "Infinity", "1e999", "1d", "0x10", "-"]
    lines += [
        make_card_line(**{field: value})
        for field in ("amount", "measure")
        for value in numeric_edge_cases
    ]
    for _ in range(400):
        time = rng.choice(["3600", "90000", str(rng.randrange(172_800))])
        lines.append(
            make_card_line(
                time,
                str(rng.randrange(9999) / 100),
                rng.choice("00001"),
                f"{rng.gauss(0, 1):.4f}",
            )
        )
    file_names = [
        "a.csv",
        "a.csv",
        "a.csv",
        "A.csv",
        "b c+d%20.csv",
        "müller/2.csv",
        "_hidden",
        "",
    ]
    return [(100 + 3 * i, rng.choice(file_names), line) for i, line in enumerate(lines)]


def _make_feedback(rng: random.Random, txns: list[tuple]) -> list[tuple]:
    reported_txns = rng.sample(txns, 200)
    records = []
    for feedback_id in rng.sample(range(900), 900):
        txn_id, _, ts, *_ = rng.choice(reported_txns)
        reported_at = rng.choice(
            [
                ts,
                ts + timedelta(days=rng.choice([-2, 1, 9.5])),
                at(days=120),
                rng.choice(txns)[2],
            ]
        )
        txn_id = rng.choice([None, 10**9, *[HOT_TXN] * 6, *[txn_id] * 9])
        records.append(
            (feedback_id, txn_id, reported_at, rng.choice([0, 0, 1, 1, 1, None, 5]))
        )
    return _with_duplicates(rng, records)


def _random_score(rng: random.Random) -> float | None:
    return rng.choice(
        [
            None,
            NAN,
            -1.0,
            1.5,
            0.0,
            1.0,
            0.3,
            0.7,
            0.5,
            *[0.42] * 10,
            *[rng.random()] * 14,
        ]
    )


def _make_holdout(rng: random.Random) -> list[tuple]:
    return [
        (
            row_id,
            rng.choice([None, -1, 1, 1, *[0] * 9]),
            _random_score(rng),
            _random_score(rng),
        )
        for row_id in range(1200)
    ]


def _make_predictions(rng: random.Random, txns: list[tuple]) -> list[tuple]:
    model_names = [
        "first",
        "first",
        "second",
        "second",
        "second",
        "orphan",
        "unregistered",
        "Second",
        "second ",
    ]
    records = []
    for _ in range(5000):
        txn_id, _, ts, *_ = rng.choice(txns)
        scored_at = max(ts, at()) + timedelta(days=rng.choice([0, 0, 1]))
        records.append(
            (
                rng.choice([None, 10**9, HOT_TXN, *[txn_id] * 9]),
                rng.choice(model_names),
                scored_at,
                _random_score(rng),
            )
        )
    return _with_duplicates(rng, records)


def _make_requests(rng: random.Random) -> list[tuple]:
    valid = make_request_body()
    bodies = [
        valid,
        None,
        "",
        "null",
        "{}",
        "7",
        f"[{valid}]",
        valid[:-9],
        valid + "x",
        valid + valid,
        f"{valid},{valid}",
    ]
    bodies += [
        f"{valid}]",
        f"\n {valid}\t",
        valid.replace('"', "'"),
        valid.upper(),
        valid.replace("amount", "\\u0061mount"),
    ]
    bodies += [
        valid[:-1] + suffix
        for suffix in (', "hour": 4}', ', "hour": null}', ', "x": {"hour": 1.5}}')
    ]
    values = (
        None,
        "",
        "12",
        "1e2",
        " 3",
        "3 ",
        "n/a",
        "NaN",
        "1e999",
        True,
        [3],
        {"v": 3},
        3.0,
        3.5,
        -7,
        24,
        1e12,
    )
    bodies += [
        make_request_body(**{field: value})
        for field in ("amount", "hour")
        for value in values
    ]
    bodies += [
        make_request_body(amount=rng.randrange(9999) / 100, hour=rng.randrange(24))
        for _ in range(200)
    ]
    return _with_duplicates(
        rng, [(i, at(days=rng.uniform(60, 75)), body) for i, body in enumerate(bodies)]
    )


def _make_calls(rng: random.Random) -> list[tuple]:
    records = [
        (
            call_id,
            at(
                days=66,
                minutes=rng.choice([rng.uniform(0, 240), 5 * rng.randrange(48), 150]),
            ),
            rng.choice(["/predict", "/predict", "/health", "/Predict", None]),
            rng.choice([None, 399, 400, 499, 500, 599, 600, *[200] * 20]),
            rng.choice([None, NAN, INF, -1.0, 0.0, *[rng.uniform(1, 900)] * 9]),
        )
        for call_id in range(900)
    ]
    return _with_duplicates(rng, records)


def _make_run_entries(rng: random.Random) -> list[tuple]:
    keys = [
        ("param", "data_source"),
        ("param", "n_train"),
        ("metric", "logistic_pr_auc"),
        ("metric", "gbm_pr_auc"),
    ]
    keys += [("Metric", "gbm_pr_auc"), ("param", "gbm_pr_auc"), ("artifact", "model")]
    values = [
        None,
        "",
        "NaN",
        "1",
        "1.",
        ".25",
        "1.01",
        "1e-1",
        " 0.3",
        "0.3\n",
        "-0.1",
        "007",
        "9" * 19,
        "é",
        "z",
    ]
    return [
        (
            f"run{rng.randrange(250)}",
            at(days=rng.randrange(3)),
            *rng.choice(keys),
            rng.choice(values + ["0.5"] * 12),
        )
        for _ in range(2000)
    ]
