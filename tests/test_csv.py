"""Tests for per-file CSV headers, type casting, rescued data, schema evolution and streaming flood zone tables."""

from __future__ import annotations

import csv
import gzip
import io
import json
import random
from collections import defaultdict
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from millrace.functions.csv_cells import split_line, try_cast_cell
from millrace.operators import csv_binding, csv_profile
from millrace.sources import replay
from millrace.sources.csv_lines import CsvLines, parent_folder
from millrace.sources.csv_records import read_records
from millrace.streaming.evolving_csv import EvolvingCsvTable
from millrace.streaming.flood_zones import LatestObjects, ZoneSummary
from millrace.streaming.sinks import await_queries
from tests.support import delete_last_commit, create_df, max_partition_fraction, rows_of

LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
SCHEMA = "id bigint, `the name` string, depth double"


def make_csv_lines(spark, files: dict[str, list[str]]) -> CsvLines:
    return CsvLines.from_table(
        create_df(
            spark,
            [(path, *line) for path in files for line in enumerate(files[path], 1)],
            LINES_SCHEMA,
        )
    )


def to_csv_line(cells: list[str], separator: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="").writerow(cells)
    return buffer.getvalue()


@hypothesis_settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text('a,;|\t" \\é🙂\x00\u2028'), min_size=1), min_size=20),
    st.sampled_from(",;|\t"),
)
def test_split_line_round_trips_quoted_cells(spark, rows, separator):
    rows = [*rows, ['"' * 50_000, "," * 50_000]]
    lines_df = create_df(
        spark, [(to_csv_line(cells, separator),) for cells in rows], "line string"
    )
    assert [
        row[0] for row in lines_df.selectExpr(split_line("line", separator)).collect()
    ] == rows


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (
            "int",
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", " 1", "1e3", "٣", "-"],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1, "0" * 30 + "1": 1},
            ["9223372036854775808", "1L"],
        ),
        (
            "double",
            {"1.": 1.0, "-.5": -0.5, "1.5E+2": 150.0},
            ["NaN", "Infinity", "1d", "1,5", ".", "0x1p3", "1 "],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-29 00:00:00"],
        ),
        ("boolean", {"TRUE": True, "fAlse": False}, ["t", "yes", "1", " true"]),
        ("string", {" 007 ": " 007 "}, []),
    ],
)
def test_try_cast_cell_accepts_only_strict_formats(spark, data_type, fitting, misfits):
    expected = {**fitting, **dict.fromkeys([*misfits, ""])}
    cells_df = create_df(spark, [(cell,) for cell in expected], "cell string")
    assert (
        dict(cells_df.selectExpr("cell", try_cast_cell("cell", data_type)).collect())
        == expected
    )


def test_timestamps_are_read_as_utc(spark):
    expected = {
        "1970-01-02": 86_400,
        "1970-01-01 01:02:03": 3723,
        "1970-01-01 24:00:00": None,
        "1970-01-01T01:02:03": None,
    }
    cells_df = create_df(spark, [(cell,) for cell in expected], "cell string")
    assert (
        dict(
            cells_df.selectExpr(
                "cell", f"unix_seconds({try_cast_cell('cell', 'timestamp')})"
            ).collect()
        )
        == expected
    )


def test_maps_columns_by_name_and_rescues_mismatched_cells(spark, either_join):
    csv_lines = make_csv_lines(
        spark,
        {
            "in/plain": [
                "id,the name,depth",
                '1,"a, ""b""",2.5',
                "",
                "x, ,deep,,é}",
                "3",
                "id,the name,depth",
                " ",
            ],
            "in/drifted": ["Depth,id,header,id", "9,4,,5"],
            "in/only header": ["depth,id"],
        },
    )
    schema = StructType.fromDDL(SCHEMA)
    assert rows_of(
        csv_binding.apply_schema(csv_lines, schema, "rescued", keep=["line_no"])
    ) == [
        (None, None, None, '{"id":" "}', 7),
        (None, " ", None, '{"_c4":"é}","depth":"deep","id":"x"}', 4),
        (None, "the name", None, '{"depth":"depth","id":"id"}', 6),
        (1, 'a, "b"', 2.5, None, 2),
        (3, None, None, None, 5),
        (4, None, None, '{"Depth":"9","_c3":"5"}', 2),
    ]
    assert rows_of(
        csv_binding.rescued_cells(csv_lines, schema).filter("line_no = 4"),
        "column_name",
        "cause",
    ) == [
        ("_c4", "surplus"),
        ("depth", "misfit"),
        ("id", "misfit"),
    ]
    assert rows_of(csv_binding.header_drift(csv_lines, schema)) == [
        ("in/drifted", "the name,depth", "Depth,header,_c3", False, 1, 0, 0),
        ("in/only header", "the name", "", True, 0, 0, 0),
        ("in/plain", "", "", False, 5, 2, 1),
    ]


def test_preserves_header_and_line_numbers_across_splits(
    spark, tmp_path, settings, either_join
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    lines = [
        "\ufeffdepth,id",
        *(f"0.5,{line_no}" if line_no % 50 else "" for line_no in range(2, 3000)),
    ]
    (tmp_path / "long file.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "short.csv.gz").write_bytes(gzip.compress(b"id,depth\n2,0.5\n"))
    (tmp_path / "empty.csv").touch()
    csv_lines = CsvLines.from_folder(spark, str(tmp_path))
    assert csv_lines.pieces.count() > 8
    rows = rows_of(
        csv_binding.apply_schema(
            csv_lines, StructType.fromDDL(SCHEMA), keep=["line_no"]
        )
    )
    assert rows == [
        (line_no, None, 0.5, line_no)
        for line_no in [2, *range(2, 3000)]
        if line_no % 50
    ]


def test_large_unsplittable_file_is_parsed_in_parallel(spark, tmp_path):
    lines = ["id", *map(str, range(2, 30_000))]
    (tmp_path / "large.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    parsed_df = csv_binding.apply_schema(
        CsvLines.from_folder(spark, str(tmp_path)),
        StructType.fromDDL(SCHEMA),
        keep=["line_no"],
    )
    assert parsed_df.filter("id = line_no").count() == len(lines) - 1
    assert max_partition_fraction(parsed_df) < 0.35


def test_replayed_part_files_map_to_original_path_and_line_number(
    spark, warehouse, either_join
):
    data = [
        (path, line_no, f"{line_no},x")
        for path in ("in/a b+%2F*é.csv", "in/_plain.csv")
        for line_no in (3, 4, 9, 10, 11, 40)
    ]
    headers = [
        ("in/a b+%2F*é.csv", 1, "n,a"),
        ("in/_plain.csv", 2, "n,b"),
        ("in/deeper/other.csv", 1, "n"),
    ]
    lines_df = create_df(
        spark, [*data, *headers, ("in/deeper/other.csv", 2, "1")][::-1], LINES_SCHEMA
    )
    replay.write_csv_files(lines_df, warehouse.root, ["in"], lines_per_part=4)
    replayed_df = CsvLines.from_folder(spark, (warehouse.root / "in").path).rows()
    lineage_columns = replay.recorded_path("file_path"), replay.recorded_line_no(
        "file_path", "line_no"
    )
    assert rows_of(replayed_df, *lineage_columns, "line_text") == sorted(data)
    assert replayed_df.select("file_path").distinct().count() == 8
    with pytest.raises(ValueError, match="outside"):
        replay.write_csv_files(lines_df, warehouse.root, ["../in"])


def test_single_cell_in_any_file_widens_inferred_type(spark):
    columns = {
        "small": (["+1", "007"], "int"),
        "big": (["1", "2147483648"], "bigint"),
        "huge": (["1", "9" * 20], "double"),
        "the `day`": (["2024-02-29", ""], "date"),
        "moment": (["2024-02-29", "2024-02-29 10:00:00"], "timestamp"),
        "flag": (["TRUE", "false"], "boolean"),
        "mixed": (["1", "true"], "string"),
        "no day": (["2024-02-29", "2023-02-29"], "string"),
        "empty": (["", ""], "string"),
    }
    lines = [",".join(cells[i] for cells, _ in columns.values()) for i in (0, 1)]
    csv_lines = make_csv_lines(
        spark,
        {
            "in/a": [",".join(columns), lines[0]],
            "in/b": [",".join(columns), lines[1] + ",x"],
            "in/c": ["BIG"],
        },
    )
    expected = [(name, data_type) for name, (_, data_type) in columns.items()]
    inferred_ddl = csv_profile.ddl_by_folder(
        csv_profile.infer_types(csv_lines, parent_folder("file_path"))
    )["in"]
    assert [
        (f.name, f.dataType.simpleString()) for f in StructType.fromDDL(inferred_ddl)
    ] == [*expected, ("BIG", "string")]
    assert (
        csv_binding.apply_schema(csv_lines, csv_profile.infer_schema(csv_lines)).dtypes
        == expected
    )


def test_zone_summary_applies_updates_and_drops_empty_groups(
    spark, warehouse, tmp_path
):
    ddl = (
        "OBJECTID long, DFIRM_ID string, FLD_ZONE string, SFHA_TF string, SHAPE_Area double, landed_at timestamp, "
        "file_path string, line_no long"
    )
    rng, latest_by_id = random.Random(5), {}
    objects = LatestObjects(warehouse, "objects")
    summary = ZoneSummary(warehouse, "summary", objects)
    for day, zones, areas in (
        (1, ["old"], [1e300, 0.1, 7e15]),
        (3, [" ae", "AE", None], [0.1, 2e-9, None]),
        (2, ["late"], [1.0]),
    ):
        landed_at = datetime(2024, 3, day, tzinfo=UTC).isoformat()
        rows = [
            (
                i,
                f"s{i % 7}",
                rng.choice(zones),
                rng.choice("TF"),
                rng.choice(areas),
                landed_at,
                "f",
                i,
            )
            for i in range(40)
        ]
        latest_by_id |= {row[0]: row for row in rows if day == 3}
        column_names = StructType.fromDDL(ddl).names
        (tmp_path / f"{day}.json").write_text(
            "\n".join(json.dumps(dict(zip(column_names, row))) for row in rows)
        )
        await_queries(summary.follow(spark.readStream.json(str(tmp_path), ddl)))
        delete_last_commit(summary.progress())
    await_queries(summary.follow(spark.readStream.json(str(tmp_path), ddl)))
    groups = defaultdict(list)
    for row in latest_by_id.values():
        groups[row[1], (row[2] or "").strip().upper()].append(row)
    expected = []
    for key, rows in sorted(groups.items()):
        areas = [row[4] for row in rows if row[4] is not None]
        total_area = pytest.approx(sum(areas), rel=1e-12) if areas else None
        expected.append(
            (*key, len(rows), sum(row[3] == "T" for row in rows), total_area)
        )
    assert rows_of(summary.read()) == expected
    assert objects.read().count() == 40
    summary.reset()
    await_queries(summary.follow(spark.readStream.json(str(tmp_path), ddl)))
    assert rows_of(summary.read()) == expected


def test_reads_folder_in_place_and_fails_if_splits_change(spark, tmp_path, settings):
    (tmp_path / "a.csv").write_text("id\n" + "12345\n" * 1000)
    csv_lines = CsvLines.from_folder(spark, str(tmp_path))
    assert (
        csv_lines.lines.inputFiles() == [(tmp_path / "a.csv").as_uri()]
        and csv_lines.rows().count() == 1000
    )
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    with pytest.raises(Exception, match="split anew"):
        csv_lines.rows().count()


def test_schema_evolution_adds_columns_without_rewriting_files(
    spark, warehouse, tmp_path
):
    def ingest_files(**files: str) -> EvolvingCsvTable:
        for name, text in files.items():
            (tmp_path / f"{name}.csv").write_text(text)
        table = EvolvingCsvTable(warehouse, "evolving")
        await_queries(table.follow(str(tmp_path)))
        return table

    initial_files = set(ingest_files(a="Id,The Name\n1, x\n").read().inputFiles())
    delete_last_commit(
        ingest_files(b="a.b,ID,,id\n5,2,p,q,r\n", c="unused\n").progress()
    )
    table = ingest_files()
    assert sorted(table.column_names()) == ["a.b", "id", "the name", "unused"]
    assert rows_of(
        table.read(), "id", "the name", "`a.b`", "unused", "_rescued_data"
    ) == [
        ("1", " x", None, None, None),
        ("2", None, "5", None, '{"_c2":"p","_c3":"q","_c4":"r"}'),
    ]
    assert initial_files < set(table.read().inputFiles())


def test_schema_inference_enforces_max_columns_for_headerless_files(spark):
    csv_lines = make_csv_lines(spark, {f"in/{i}": [f"{i},x"] for i in range(5)})
    with pytest.raises(ValueError, match="more than 5 columns"):
        csv_profile.infer_schema(csv_lines, max_columns=5)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_cells_across_splits(
    spark, tmp_path, settings, line_end, monkeypatch
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    monkeypatch.setattr("millrace.sources.csv_records.read_plainly", None)
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(['"', "\n", "\r\n", ",", " ", "é"], k=rng.randrange(9)))
        for _ in range(600)
    ]
    rows = [(f"{i:03d}", texts[i] or None, texts[-i] or None) for i in range(300)] + [
        ("long", "line\n" * 900, None)
    ]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "two\nlines", "b"), *rows]
        )
    result_df = read_records(spark, str(tmp_path))
    assert result_df.columns == ["id", "two\nlines", "b"] and rows_of(result_df) == rows


def test_quote_in_unquoted_cell_is_literal_and_missing_cells_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,5" pipe\n2,"x\ny"\n3,2" nail\n')
    assert rows_of(read_records(spark, str(tmp_path))) == [
        ("1", '5" pipe'),
        ("2", "x\ny"),
        ("3", '2" nail'),
    ]
    (tmp_path / "a.csv").write_text("id,name\n1\n")
    with pytest.raises(Exception, match="does not have 2 cells"):
        read_records(spark, str(tmp_path)).collect()
