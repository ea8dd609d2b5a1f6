"""Minimal input tables that still satisfy their schemas. All rows are synthetic test data."""

from pathlib import Path

from tests.awkward_tables import SAVED_MODEL, make_card_line, make_request_body
from tests.support import at, write_table
from tillwatch.sources.tables import SCHEMAS

_MODEL_TABLES = {
    "saved_model": SAVED_MODEL,
    "model_releases": [
        ("old", None, at(), 0.5, 0.1, 0.1),
        ("new", "old", at(), 0.5, 0.1, 0.1),
    ],
}
_REFERENCE_TIME = at(days=40)

# Maps each content kind to a factory that returns the i-th row of every table.
_ROW_FACTORIES = {
    "no rows": lambda i: {},
    "only required values": lambda i: {
        "txns": (i, i % 7, at(days=i), None, None, at(days=i)),
        "txn_feed": (i, None, None, None, None, None, at(days=i)),
        "card_file": (i, "", ""),
        "label_feedback": (i, None, at(days=i), None),
        "holdout_scores": (i, None, None, None),
        "prediction_log": (None, "new", at(days=i), None),
        "score_requests": (i, at(days=i), None),
        "service_log": (i, at(days=i), None, None, None),
        "run_log": (str(i), at(days=i), "metric", "gbm_pr_auc", None),
    },
    "all rows alike": lambda i: {
        "txns": (i, 7, _REFERENCE_TIME, 5.0, int(i % 4 == 0), _REFERENCE_TIME),
        "txn_feed": (1, 1, 7, _REFERENCE_TIME, 6.0, 0, _REFERENCE_TIME),
        "card_file": (i, "a.csv", make_card_line(label=str(i % 2))),
        "label_feedback": (1, 1, _REFERENCE_TIME, 1),
        "holdout_scores": (i, i % 2, 0.5, 0.5),
        "prediction_log": (i // 2, ("old", "new")[i % 2], _REFERENCE_TIME, 0.5),
        "score_requests": (1, _REFERENCE_TIME, make_request_body()),
        "service_log": (1, _REFERENCE_TIME, "/predict", 200, 1.0),
        "run_log": (str(i), _REFERENCE_TIME, "metric", "gbm_pr_auc", "0.5"),
    },
}
CONTENT_KINDS = tuple(_ROW_FACTORIES)


def write_minimal_tables(
    data_dir: Path | str, content_kind: str, n_rows: int = 100
) -> None:
    """Write all input tables for the given content kind, one of `CONTENT_KINDS`."""
    rows = [_ROW_FACTORIES[content_kind](i) for i in range(n_rows)]
    for name in SCHEMAS:
        write_table(
            data_dir,
            name,
            _MODEL_TABLES.get(name) or [row[name] for row in rows if row],
        )
