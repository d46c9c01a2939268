"""Tests for CSV reading and writing, upload parsing and keyed table upserts."""

import csv
import io
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_column, make_dataframe, prediction, make_upload
from wearwatch.errors import MissingInputError, UnreadableInputError
from wearwatch.schema import (
    LABELLED_SCHEMA,
    PREDICTIONS_SCHEMA,
    READING_COLUMNS,
    READINGS_SCHEMA,
)
from wearwatch.sources.csv_files import InputSpec, read_source, write_csv
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.uploads import read_uploads

HEADER = ",".join(READING_COLUMNS)


def test_csv_columns_are_mapped_by_header_name(spark, tmp_path):
    header = f"\ufeffprobabilidade_falha,FP (Falha Potencia)_predito,turno,falha_predita,{HEADER}"
    (tmp_path / "scores.csv").write_bytes(
        f'{header}\r\n0.25,1.0,B,0,7,"a\nb",L,1, 2,3,4,5,6\r\n'.encode()
    )
    row = read_source(
        spark, InputSpec(f"{tmp_path}/scores.csv", multiline=True), PREDICTIONS_SCHEMA
    ).first()
    assert tuple(row) == (7, "a\nb", "L", "1", " 2", "3", "4", "5", "6", 0, 0.25, 1)
    assert row.fp_predito == 1


def test_csv_with_single_line_records_is_split_across_partitions(
    spark, tmp_path, setting
):
    lines = [
        f"\ufeff{HEADER}",
        *[f'{row_id},"a,""b",L,1,2,3,4,5,6' for row_id in range(300)],
    ]
    (tmp_path / "readings.csv").write_bytes("\r\n".join(lines).encode())
    setting("spark.sql.files.maxPartitionBytes", "2000")
    readings = read_source(spark, f"{tmp_path}/readings.csv", READINGS_SCHEMA)
    assert collect_column(readings, "id") == list(range(300))
    assert set(collect_column(readings, "id_produto")) == {'a,"b'}
    assert readings.selectExpr("spark_partition_id()").distinct().count() > 1


# Synthetic, deliberately malformed CSV lines mapped to their expected rejection reasons.
BAD_LINES = {
    '10,"L1,L,1,2,3,4,5,6': "a quote stays open",
    '11,L1,L,1,2,3,4,5,"6': "a quote stays open",
    "12,L1,L,1,2,3,4,40,5,10": "cell count differs from the header",
    "abc,L1,L,1,2,3,4,5,6": "id is no whole number",
}


def write_readings_csv(directory, bad_lines):
    valid_lines = [f"{row_id},L1,L,1,2,3,4,5,6" for row_id in range(100, 1100)]
    (directory / "readings.csv").write_text(
        "\n".join([HEADER, *valid_lines[:10], *bad_lines, *valid_lines[10:]])
    )
    return f"{directory}/readings.csv"


def test_every_line_is_accepted_or_quarantined(spark, tmp_path):
    source = InputSpec(
        write_readings_csv(tmp_path, BAD_LINES), quarantine=f"{tmp_path}/unreadable"
    )
    assert collect_column(read_source(spark, source, READINGS_SCHEMA), "id") == list(
        range(100, 1100)
    )
    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/unreadable/lines")
            .select("line", "reason")
            .collect()
        )
        == BAD_LINES
    )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("line", BAD_LINES)
def test_malformed_record_raises_without_quarantine(spark, tmp_path, line, multiline):
    with pytest.raises(UnreadableInputError, match="readings.csv"):
        read_source(
            spark,
            InputSpec(write_readings_csv(tmp_path, [line]), multiline),
            READINGS_SCHEMA,
        )


def test_mismatched_file_headers_raise_error(spark, tmp_path):
    write_readings_csv(tmp_path, [])
    (tmp_path / "other.csv").write_text(
        ",".join(reversed(READING_COLUMNS)) + "\n1,2,3,4,5,6,L,L1,7"
    )
    with pytest.raises(UnreadableInputError, match="differs from that of"):
        read_source(
            spark,
            InputSpec(str(tmp_path), quarantine=f"{tmp_path}/_unreadable"),
            READINGS_SCHEMA,
        )


def test_predictions_are_written_with_long_headers_and_read_with_long_or_short(
    spark, tmp_path
):
    archive = make_dataframe(
        spark, "past_predictions", [prediction(1, 0.9, fdf_predito=1, fa_predito=None)]
    )
    write_csv(archive.drop("scored_at").coalesce(1), str(tmp_path), "predictions")
    (csv_path,) = tmp_path.glob("predictions/*.csv")
    assert ",FDF (Falha Desgaste Ferramenta)_predito," in csv_path.read_text()
    short_header_upload = make_upload(
        1, "predictions", "id,fdf_predito,fp_predito,fa_predito\n1,1,0,"
    )
    for loaded_df in (
        read_source(spark, str(csv_path.parent), PREDICTIONS_SCHEMA),
        read_source(spark, str(csv_path), PREDICTIONS_SCHEMA),
        read_uploads(spark, str(csv_path.parent), "predictions"),
        read_uploads(
            spark,
            make_dataframe(spark, "uploaded_files", [short_header_upload]),
            "predictions",
        ),
    ):
        assert loaded_df.select(
            "fdf_predito", "fp_predito", "fa_predito"
        ).collect() == [(1, 0, None)]


def test_missing_path_or_columns_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nothing found at"):
        read_source(spark, f"{tmp_path}/absent.csv", READINGS_SCHEMA)
    with pytest.raises(MissingInputError, match="lacks the columns falha_maquina"):
        read_source(
            spark, make_dataframe(spark, "scoring_readings", []), LABELLED_SCHEMA
        )


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(st.text('a ,"\\é', max_size=8), min_size=80, max_size=200))
def test_upload_field_parsing_matches_csv_module(spark, suffixes):
    lines = [f"{row_id},{suffix}" for row_id, suffix in enumerate(suffixes)]
    expected = {}
    for row_id, line in enumerate(lines):
        records = list(csv.reader(io.StringIO(f"{line}\nnext")))
        if len(records) == 2 and len(records[0]) == 3:
            expected[row_id] = tuple(field or None for field in records[0][1:])
    uploads = make_dataframe(
        spark,
        "uploaded_files",
        [make_upload(1, "scoring", "\n".join(["id,tipo,torque", *lines]))],
    )
    accepted_df = read_uploads(spark, uploads, "scoring").filter("reason IS NULL")
    assert {row.id: (row.tipo, row.torque) for row in accepted_df.collect()} == expected


def test_rejected_lines_retain_line_number_text_and_reason(spark):
    long_field = '"' + 'x"",' * 50_000 + '"'
    text = f'id,tipo\n1,L\n\n2,"L\n3\n-4,L\n5,{long_field}\n'
    lines = read_uploads(
        spark,
        make_dataframe(spark, "uploaded_files", [make_upload(1, "scoring", text)]),
        "scoring",
    )
    assert [
        tuple(row)
        for row in lines.select("line_no", "rejected_text", "reason")
        .orderBy("line_no")
        .collect()
    ] == [
        (2, None, None),
        (4, '2,"L', "a quote stays open"),
        (5, "3", "cell count differs from the header"),
        (6, "-4,L", "id is not 1 to 18 digits"),
        (7, None, None),
    ]


def test_multi_partition_directory_read_matches_table_read(spark, tmp_path, setting):
    texts = {
        "long.csv": "\ufefftipo,id\r\n"
        + "".join(f"M,{n}\r\n" if n % 50 else "\r\n" for n in range(900)),
        "short.csv": 'id,torque\n1,"4,5"\nbad',
        "empty.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    upload_rows = [
        make_upload(n, "scoring", text) | {"file_name": name}
        for n, (name, text) in enumerate(texts.items())
    ]
    setting("spark.sql.files.maxPartitionBytes", "700")
    from_directory, from_table = (
        read_uploads(spark, source, "scoring")
        .drop("file_id", "uploaded_at")
        .orderBy("file_name", "line_no")
        .collect()
        for source in (
            str(tmp_path),
            make_dataframe(spark, "uploaded_files", upload_rows),
        )
    )
    assert len(from_directory) == 884
    assert from_directory == from_table


def test_upserts_stay_consistent_across_retries_failures_and_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], changes_per_snapshot=3)
    with pytest.raises(MissingInputError):
        table.read()
    expected = {}
    for version in (0, 0, 1, 2, 2, 9, 9, 10, 11):
        table.upsert(
            spark.range(version, version + 3).selectExpr("id", f"{version} AS value"),
            version,
        )
        expected |= dict.fromkeys(range(version, version + 3), version)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert sorted(os.listdir(tmp_path / "snapshots")) == ["0", "9"]

    with pytest.raises(Exception, match="stopped halfway"):
        table.upsert(
            spark.range(3).selectExpr(
                "id", "if(id = 2, raise_error('stopped halfway'), 12) AS value"
            ),
            12,
        )
    assert table.latest_version() == 11
    assert dict(table.read().collect()) == expected
    with pytest.raises(ValueError, match="older"):
        table.upsert(table.read(), 3)


def test_writer_deletes_only_its_own_stale_snapshots(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"]).upsert(spark.range(1), 0)
    table = KeyedTable(spark, str(tmp_path), ["id"], changes_per_snapshot=1)
    for version in range(1, 5):
        table.upsert(spark.range(version, version + 1), version)
    assert sorted(os.listdir(tmp_path / "snapshots")) == ["0", "3", "4"]
    assert collect_column(table.read(), "id") == [0, 1, 2, 3, 4]
