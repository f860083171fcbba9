"""Tests for file ingestion, CSV round trips and recovery from interrupted runs."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from deedwright.functions.parsing import parse_csv_fields, field_count
from deedwright.functions.sales import is_usable
from deedwright.plans import encoding, loading, quality, releases
from deedwright.plans.loading_sql import (
    EXTRACT_HEAD,
    LOAD_LEDGER,
    REJECTED_LINES,
    TYPED_REGISTER,
)
from deedwright.plans.releases_sql import MERGED_REGISTER
from deedwright.plans.shared_sql import IS_COMPLETE, IS_VALID_CHANGE
from deedwright.runtime import literal_table, session_settings
from deedwright.schema import CATEGORY_COLUMNS
from deedwright.sources.lines import read_numbered_lines
from deedwright.sources.store import Store
from deedwright.sources.tables import (
    read_changes,
    read_deliveries,
    read_sales,
    read_usable_sales,
)
from tests.made_up import csv_line, sale
from tests.support import assert_same_rows, assert_same_table, run_sql


@pytest.fixture(autouse=True)
def many_splits_per_file(spark):
    conf = {
        "spark.sql.files.maxPartitionBytes": "8000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, conf):
        yield


def extract_archive(input_dir, table, output_dir):
    """Write an archive table's lines back to text files and return all lines in order."""
    output_dir.mkdir()
    lines_pdf = run_sql(input_dir, f"FROM {table} ORDER BY line_id").to_pandas()
    for file_name, group in lines_pdf.groupby("file_name"):
        (output_dir / file_name).write_text(
            "\n".join(group.line_text) + "\n", encoding="utf-8"
        )
    return list(lines_pdf.line_text)


def part_files(spark, output_dir, table):
    return sorted(Path(Store(spark, str(output_dir)).path(table)).glob("part-*"))


def test_csv_parsing_matches_python_csv_module(spark):
    # Fuzz with characters that commonly break CSV parsers, truncating each line at random.
    rng = random.Random(3)
    lines = ["a," + "," * 30_000, '"' + "x," * 30_000 + '",b', '"']
    for _ in range(5000):
        texts = [
            "".join(rng.choices('"",, \\#aé\t', k=rng.randrange(5))) for _ in range(6)
        ]
        quoted = [
            csv_line([text]) if set(text) & set('",') or rng.random() < 0.5 else text
            for text in texts
        ]
        lines.append("x," + ",".join(quoted)[: rng.randrange(40)])
    df = literal_table(spark, zip(lines), "line string")
    parsed = df.select(
        "line", field_count("line"), parse_csv_fields("line", "abcde")
    ).collect()
    assert len(parsed) == len(lines)
    for line, count, *fields in parsed:
        expected = next(csv.reader([line]))
        assert count == len(expected), line
        assert fields == [text or None for text in (expected + [""] * 5)[:5]], line


def test_file_and_directory_loads_match_archive(spark, awkward_dir, tmp_path):
    extract_archive(awkward_dir, "register_lines", tmp_path / "csv")
    loaded_df = loading.load_register(
        spark, str(tmp_path / "csv"), str(tmp_path / "all")
    )
    assert_same_table(loaded_df.toArrow(), run_sql(awkward_dir, TYPED_REGISTER))
    loaded_df = loading.load_register(
        spark, str(tmp_path / "csv/b.csv"), str(tmp_path / "one")
    )
    expected = run_sql(awkward_dir, f"{TYPED_REGISTER} AND file_name = 'b.csv'")
    assert_same_table(loaded_df.toArrow(), expected)


def test_text_lines_are_numbered_across_splits_and_files(
    spark, awkward_dir, tmp_path, either_plan
):
    lines = extract_archive(awkward_dir, "register_lines", tmp_path / "csv")
    numbered_df = read_numbered_lines(spark, str(tmp_path / "csv")).select(
        "line_id", "line_text"
    )
    assert sorted(numbered_df.collect()) == list(enumerate(lines, 1))


def test_every_line_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    lines = extract_archive(awkward_dir, "register_lines", tmp_path / "csv")
    rejected_df = loading.validate_register(
        spark, str(tmp_path / "csv"), str(tmp_path / "out")
    )
    expected = run_sql(awkward_dir, REJECTED_LINES).drop_columns("line_id")
    assert_same_table(rejected_df.drop("line_id").toArrow(), expected)
    assert all(lines[row.line_id - 1] == row.line_text for row in rejected_df.collect())
    accepted_df = Store(spark, str(tmp_path / "out")).latest("sales")
    assert_same_table(
        accepted_df.toArrow(),
        run_sql(awkward_dir, f"{TYPED_REGISTER} AND {IS_COMPLETE}"),
    )


@pytest.mark.parametrize("count", [0, 3, 333, 10_000])
def test_head_is_written_unchanged_in_order(
    spark, awkward_dir, tmp_path, either_plan, count
):
    lines = extract_archive(awkward_dir, "register_lines", tmp_path / "csv")[:count]
    head_df = loading.cut_register(
        spark, str(tmp_path / "csv"), str(tmp_path / "out"), count
    )
    assert sorted(head_df.collect()) == list(enumerate(lines, 1))
    written = b"".join(
        part.read_bytes() for part in part_files(spark, tmp_path / "out", "lines")
    )
    assert written.decode() == "".join(f"{line}\n" for line in lines)


def test_extract_subset_round_trip_preserves_order(
    spark, awkward_dir, tmp_path, either_plan
):
    extract_archive(awkward_dir, "extract_lines", tmp_path / "csv")
    expected = run_sql(awkward_dir, f"FROM ({EXTRACT_HEAD}) WHERE row_no <= 100")
    head_df = loading.cut_extract(
        spark, str(tmp_path / "csv"), str(tmp_path / "out"), 100
    )
    assert_same_table(head_df.toArrow(), expected)
    records_path = Store(spark, str(tmp_path / "out")).path("records")
    reloaded_df = loading.cut_extract(spark, records_path, str(tmp_path / "again"))
    assert_same_table(reloaded_df.toArrow(), expected)


def test_single_nonconforming_value_widens_inferred_type(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    header = 'n,"a, b",when,N,,long,padded\n'
    (tmp_path / "csv/1.csv").write_text(
        header + '007,1,2001-02-03,1,NA,1,1\n"NA",2\n\n'
    )
    (tmp_path / "csv/2.csv").write_text(
        header + f"-1,2.5,2001-02-03 04:05,x,,{10**18}, 1,extra\n"
    )
    column_types_df = loading.load_extract(
        spark, str(tmp_path / "csv"), str(tmp_path / "out")
    )
    assert column_types_df.collect() == [
        (1, "n", "integer", 1, 2),
        (2, "a, b", "number", 0, 3),
        (3, "when", "timestamp", 1, 2),
        (4, "N", "text", 1, 2),
        (5, "", "text", 3, 0),
        (6, "long", "number", 1, 2),
        (7, "padded", "text", 1, 2),
    ]
    records_df = Store(spark, str(tmp_path / "out")).latest("records")
    assert records_df.columns == [
        "n",
        "a, b",
        "when",
        "N_4",
        "column_5",
        "long",
        "padded",
    ]
    assert (
        -1,
        2.5,
        datetime(2001, 2, 3, 4, 5),
        "x",
        None,
        1e18,
        " 1",
    ) in records_df.collect()


def test_typed_extract_records_match_source_values(spark, data_dir):
    projection = "* EXCLUDE (row_no) REPLACE (sale_date::TIMESTAMP AS sale_date)"
    sql = f"SELECT {projection} FROM ({EXTRACT_HEAD})"
    records_df = loading.extract_typed_records(spark, data_dir)
    assert_same_table(records_df.toArrow(), run_sql(data_dir, sql))


def test_export_overwrites_previous_output_only_on_success(
    spark, awkward_dir, tmp_path
):
    sales_df = read_sales(spark, awkward_dir)
    loading.export_complete_sales(sales_df, str(tmp_path))
    reexported_df = loading.export_complete_sales(
        sales_df.where("county = 'LONE'"), str(tmp_path)
    )
    assert reexported_df.collect() == sales_df.where("county = 'LONE'").collect()
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = sales_df.withColumn(
            "saon", F.expr("string(raise_error('made-up failure'))")
        )
        loading.export_complete_sales(failing_df, str(tmp_path))
    csv_df = spark.read.csv(str(tmp_path / "sales"), header=True)
    assert csv_df.columns == sales_df.columns and [
        row.county for row in csv_df.collect()
    ] == ["LONE"]


def test_same_named_files_in_different_directories_are_both_loaded(spark, tmp_path):
    source = str(tmp_path / "land/*/sales.csv")
    output_dir = str(tmp_path / "out")
    for month in (1, 2):
        (tmp_path / f"land/0{month}").mkdir(parents=True)
        line = csv_line(sale(price=month).values())
        (tmp_path / f"land/0{month}/sales.csv").write_text(f"{line}\n" * month)
        loading.load_new_files(spark, source, output_dir)
    ledger_df = loading.load_new_files(spark, source, output_dir).select(
        "file_name", "loaded_count"
    )
    assert sorted(ledger_df.collect()) == [("sales.csv", 1), ("sales.csv", 2)]
    loaded_rows = Store(spark, output_dir).appended("sales").collect()
    assert sorted(row.price for row in loaded_rows) == [1, 2, 2]


@pytest.mark.parametrize(
    "job", [loading.cut_register, loading.cut_extract, loading.cut_csv]
)
def test_head_skips_later_files_and_avoids_full_file_scan(spark, tmp_path, job):
    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(entry.getBytesRead() for entry in statistics)

    (tmp_path / "csv").mkdir()
    # Use unusually long lines so that the initial estimate of bytes to read is too low.
    lines = [f"{number},{'x' * 500}\n" for number in range(120_000)]
    (tmp_path / "csv/a b.csv").write_text("".join(lines[:100]))
    (tmp_path / "csv/b.csv").write_text("".join(lines[100:]))
    (tmp_path / "csv/c.csv.gz").write_text("made up to fail if it is ever opened")
    bytes_before = get_bytes_read()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        head_rows = sorted(
            job(spark, str(tmp_path / "csv"), str(tmp_path / "out"), 1000).collect()
        )
    assert get_bytes_read() - bytes_before < 0.2 * 500 * len(lines)
    header_indices = () if job is loading.cut_register else (0, 100)
    expected = [number for number in range(1002) if number not in header_indices][:1000]
    assert [int(row[1].partition(",")[0]) for row in head_rows] == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_generic_csv_head_preserves_header_and_values(spark, tmp_path, line_end):
    header = ["place", "a, b.c", "row_no", "place", ""]
    values = [
        " 007 ",
        'say "hi"',
        "a\\",
        "x\ny",
        "x\r\ny",
        "Tŷ,",
        "NA",
        "",
        "#",
        "1.10",
    ]
    records = [[values[(row + col) % 10] for col in range(5)] for row in range(12)]
    (tmp_path / "csv").mkdir()
    for file_name, file_rows in {
        "1.csv": records[:5],
        "2.csv": [],
        "3.csv": records[5:],
    }.items():
        with open(
            tmp_path / "csv" / file_name, "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows([header, *file_rows])
    for count in (0, 9, 100):
        head_df = loading.cut_csv(
            spark, str(tmp_path / "csv"), str(tmp_path / "out"), count
        )
        expected = [
            [None if text in ("", "NA") else text for text in row]
            for row in records[:count]
        ]
        assert head_df.columns == ["row_no", *header]
        assert sorted(map(list, head_df.collect())) == [
            [n, *row] for n, row in enumerate(expected, 1)
        ]
        with open(
            part_files(spark, tmp_path / "out", "records")[0], encoding="utf-8"
        ) as file:
            assert next(csv.reader(file)) == header


@pytest.mark.usefixtures("either_plan")
def test_files_load_exactly_once_across_failures_and_reruns(
    spark, awkward_dir, tmp_path, monkeypatch
):
    extract_archive(awkward_dir, "register_lines", tmp_path / "csv")
    source = str(tmp_path / "csv")
    output_dir = str(tmp_path / "out")
    assert (
        loading.load_new_files(spark, source, output_dir, through="a.csv").count() == 2
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(loading, "_ledger_entries", raise_interrupt)
        loading.load_new_files(spark, source, output_dir)

    expected = run_sql(awkward_dir, LOAD_LEDGER)
    for _ in range(2):
        ledger_df = loading.load_new_files(spark, source, output_dir).drop("file_path")
        assert_same_table(ledger_df.toArrow(), expected)
        loaded_count = Store(spark, output_dir).appended("sales").count()
        assert loaded_count == sum(expected["loaded_count"].to_pylist())


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.latest("numbers")
    store.publish({"numbers": spark.range(3)})
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(1).selectExpr(
            "int(raise_error('made-up failure')) AS id"
        )
        store.publish({"numbers": spark.range(5), "broken": failing_df})
    assert store.latest("numbers").count() == 3
    store.publish({"numbers": spark.range(7)})
    assert (store.latest("numbers").count(), store.appended("numbers").count()) == (
        7,
        10,
    )


def test_merge_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    register_df = read_sales(spark, awkward_dir)
    changes_df = read_changes(spark, awkward_dir)
    for batch_filter in ("change_id < 700", "change_id >= 700"):
        register_df = releases.update_register(
            register_df, changes_df.where(batch_filter), str(tmp_path)
        )
    expected = run_sql(awkward_dir, MERGED_REGISTER)
    assert_same_table(register_df.toArrow(), expected)
    replayed_df = releases.update_register(register_df, changes_df, str(tmp_path))
    assert_same_table(replayed_df.toArrow(), expected)
    invalid_changes = run_sql(
        awkward_dir, f"FROM register_changes WHERE NOT {IS_VALID_CHANGE}"
    )
    assert_same_table(
        Store(spark, str(tmp_path)).latest("quarantine").toArrow(), invalid_changes
    )


def test_every_complete_sale_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    invalid_df = quality.quarantine_invalid_sales(
        read_sales(spark, awkward_dir), str(tmp_path)
    )
    combined_df = (
        Store(spark, str(tmp_path))
        .latest("sales")
        .unionByName(invalid_df.drop("faults"))
    )
    assert_same_rows(
        combined_df.collect(),
        quality.drop_incomplete_sales(spark, awkward_dir).collect(),
    )


def test_vocabulary_refresh_preserves_existing_indices(spark, awkward_dir, tmp_path):
    register_df = read_usable_sales(spark, awkward_dir)
    incoming_df = read_deliveries(spark, awkward_dir, is_usable(), CATEGORY_COLUMNS)
    extended_df = incoming_df.unionByName(incoming_df.replace("EAST", "BRAND NEW"))
    first_df, second_df, rerun_df = (
        encoding.refresh_vocabulary(register_df, sales_df, str(tmp_path))
        for sales_df in (incoming_df, extended_df, extended_df)
    )
    index_cols = ["column_name", "category", "category_index"]
    assert set(first_df.select(index_cols).collect()) < set(
        second_df.select(index_cols).collect()
    )
    assert_same_rows(rerun_df.collect(), second_df.collect())
    indices = [
        row.category_index
        for row in second_df.where("column_name = 'district'").collect()
    ]
    assert sorted(indices) == list(range(len(indices)))
