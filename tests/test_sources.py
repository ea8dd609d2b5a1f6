"""Tests for input reading and validation. All CSV lines and request bodies here are synthetic."""

import shutil
from datetime import UTC, datetime

import pytest

from tests.awkward_tables import make_card_line, make_request_body
from tests.support import (
    assert_same_rows,
    at,
    collect_as_pandas,
    create_table_df,
    write_table,
)
from tillwatch.plans import ingestion
from tillwatch.sources import card_csv
from tillwatch.sources.requests import (
    parse_requests,
    get_rejected_requests,
    get_valid_requests,
)
from tillwatch.sources.scores_csv import read_scores
from tillwatch.sources.store import Table
from tillwatch.sources.tables import (
    TRANSACTION_SCHEMA,
    SchemaError,
    conform_to_schema,
    read_table,
)
from tillwatch.sources.transactions import select_transaction_source


def test_conform_to_schema_renames_and_upcasts_columns(spark):
    source_df = spark.createDataFrame(
        [(1, "tok_a", datetime(2026, 3, 8, 2, 30, tzinfo=UTC), 5, True)],
        "id int, card string, paid timestamp, amount int, bad boolean",
    )
    column_mapping = {
        "id": "txn_id",
        "card": "card_id",
        "paid": "ts",
        "bad": "is_fraud",
    }
    conformed_df = conform_to_schema(source_df, TRANSACTION_SCHEMA, column_mapping)
    assert conformed_df.collect() == [(1, "tok_a", datetime(2026, 3, 8, 2, 30), 5.0, 1)]


def test_schema_error_lists_all_missing_and_incompatible_columns(spark):
    expected_message = (
        "txn_id is double, not bigint; column card_id is missing; column ts is string"
    )
    with pytest.raises(SchemaError, match=expected_message):
        conform_to_schema(
            spark.createDataFrame([], "txn_id double, ts string"), TRANSACTION_SCHEMA
        )


def test_falls_back_to_ledger_only_when_card_file_is_missing_or_empty(
    spark, tiny_dir, tmp_path
):
    shutil.copy(f"{tiny_dir}/txns.parquet", tmp_path)
    assert select_transaction_source(spark, str(tmp_path))[1] == "ledger"
    write_table(tmp_path, "card_file", [])
    assert select_transaction_source(spark, str(tmp_path))[1] == "ledger"
    write_table(tmp_path, "card_file", [(1, "a.csv", "only an invalid line")])
    txns_df, source = select_transaction_source(spark, str(tmp_path))
    assert (txns_df.count(), source) == (0, "card_file")


def test_selects_csv_export_in_data_directory_as_source(spark, tmp_path):
    (tmp_path / "card_file").mkdir()
    (tmp_path / "card_file" / "export.csv").write_text(f"Time,V1\n{make_card_line()}\n")
    txns_df, source = select_transaction_source(spark, str(tmp_path))
    assert (txns_df.collect(), source) == (
        [(2, 0, at(seconds=10), 12.5, 0)],
        "card_file",
    )


def test_invalid_lines_are_quarantined_with_reason(spark):
    reasons = {
        "1,2,3": "wrong_field_count",
        make_card_line(amount='"1,5"'): "not_a_number",
        make_card_line(label='"1'): "not_a_number",
        make_card_line(measure="1e999"): "not_a_number",
        make_card_line(time="-1"): "bad_time",
        make_card_line(label=""): "bad_label",
    }
    lines_df = create_table_df(
        spark, "card_file", [(i, "a.csv", text) for i, text in enumerate(reasons)]
    )
    assert (
        dict(
            card_csv.quarantined(card_csv.parse_lines(lines_df))
            .select("line_text", "reason")
            .collect()
        )
        == reasons
    )


def test_loads_csv_directory_and_overwrites_outputs_on_rerun(spark, tmp_path, out_dir):
    csv_dir = tmp_path / "csv"
    header = ",".join(f'"{name}"' for name in card_csv.FIELDS)
    csv_dir.mkdir()
    (csv_dir / "a 1+1.csv").write_bytes(
        "\r\n".join([header, make_card_line(time="1.5"), "", "broken"]).encode()
    )
    (csv_dir / "b.csv").write_text(
        "\n".join([header, make_card_line(time="60", amount="", label='"1"'), ""])
    )
    for _ in range(2):
        loaded_df = ingestion.load_card_file(spark, "", out_dir, csv_dir=str(csv_dir))
        rows = sorted(row[:5] for row in loaded_df.collect())
        assert rows == [
            (2, 0, at(seconds=1.5), 12.5, 0),
            (6, 0, at(minutes=1), None, 1),
        ]
        quarantine_df = Table(spark, f"{out_dir}/quarantine").read()
        assert quarantine_df.collect() == [
            (4, "a 1+1.csv", "wrong_field_count", "broken")
        ]


def test_line_ids_are_sequential_across_input_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "\n".join(str(number) for number in range(1, 2001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines_pdf = collect_as_pandas(
        card_csv.read_lines(session, str(tmp_path)), "line_id"
    )
    assert (
        list(lines_pdf.line_id)
        == list(lines_pdf.line_text.astype(int))
        == list(range(1, 2001))
    )


def test_csv_exports_round_trip(spark, awkward_dir, out_dir):
    lines_df = read_table(spark, awkward_dir, "card_file")
    card_csv.write_csv_exports(lines_df, out_dir)
    expected, actual = (
        collect_as_pandas(df, "file_name", "line_id")
        for df in (lines_df, card_csv.read_lines(spark, out_dir))
    )
    assert expected.drop(columns="line_id").equals(actual.drop(columns="line_id"))


def test_request_parsing_requires_strict_json(spark):
    valid_body = make_request_body()
    suffixes = (
        ",}",
        ', "x": NaN}',
        ', "x": 01}',
        ', "x": +1}',
        ', "x": .5}',
        ", x: 1}",
        ', "x": "\t"}',
        "/**/}",
    )
    malformed = [valid_body[:-1] + suffix for suffix in suffixes] + [
        valid_body + ',{"_seal":"0"}]',
        valid_body + ",",
    ]
    bodies = [
        *malformed,
        make_request_body(hour=3.5, amount=None),
        make_request_body(hour="4", note="x" * 50_000),
    ]
    parsed_df = parse_requests(
        create_table_df(
            spark, "score_requests", [(i, at(), body) for i, body in enumerate(bodies)]
        )
    )
    reasons = list(
        collect_as_pandas(get_rejected_requests(parsed_df), "request_id").reason
    )
    assert reasons == ["body: malformed"] * len(malformed) + [
        "amount: missing; hour: not_whole"
    ]
    assert get_valid_requests(parsed_df).select("amount", "hour").collect() == [
        (950.0, 4.0)
    ]


def test_read_scores_raises_on_missing_file_or_wrong_header(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no scores"):
        read_scores(spark, str(tmp_path / "absent.csv"))
    (tmp_path / "scores.csv").write_text("y,score\n1,0.5\n")
    with pytest.raises(SchemaError, match="score_a"):
        read_scores(spark, str(tmp_path))


def test_merge_txn_feed_is_idempotent(spark, awkward_dir, out_dir):
    first_run_df = ingestion.merge_txn_feed(spark, awkward_dir, out_dir).drop(
        "merge_action"
    )
    ingestion.merge_txn_feed(spark, awkward_dir, out_dir)
    assert_same_rows(
        Table(spark, f"{out_dir}/ledger", key=["txn_id"]).read(), first_run_df
    )
    quarantine_pdf = collect_as_pandas(Table(spark, f"{out_dir}/quarantine").read())
    assert quarantine_pdf.delivery_id.is_unique
    assert set(quarantine_pdf.reason) == {
        "missing txn_id",
        "missing card_id",
        "missing ts",
    }
