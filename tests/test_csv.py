"""Tests for reading and writing CSV files. All malformed input is synthetic."""

import csv
import gzip
import io
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER, COUNTRY, ID, NAME, RESULT_COLUMNS
from firmfold.operators.representatives import attach_representatives
from firmfold.plans.dedupe import load_csv
from firmfold.sources import csv_delivery
from firmfold.sources.csv_delivery import OWN_ID
from firmfold.sources.csv_lines import FILE, LINE, TEXT, read_csv_lines
from firmfold.sources.results import read_result_csv, write_result_csv
from tests.support.results import assert_rows, collect_tuples
from tests.support.sessions import configured, get_query_plan, make_records_df

HEADER = f"{NAME},{COUNTRY}"
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def write_input_files(base_dir: Path, **files: str) -> str:
    (base_dir / "in").mkdir()
    for name, content in files.items():
        (base_dir / "in" / f"{name}.csv").write_bytes(content.encode())
    return str(base_dir / "in")


def read_record_texts(spark, base_dir: Path, content: str, **options) -> list[str]:
    lines = read_csv_lines(spark, write_input_files(base_dir, a=content), **options)
    return [text for (text,) in collect_tuples(lines.orderBy(LINE).select(TEXT))]


def test_load_csv_uses_per_file_headers_and_assigns_ids_before_cleaning(
    spark, tmp_path
):
    path = write_input_files(
        tmp_path,
        a=f'\ufeff{HEADER}\r\n"Ox, ""The"" Firm",NA\r\n\r\n!!!,US\r\nNULL,us\r\nShort\r\n',
        b=f'{ID},{COUNTRY},own,"{NAME}"\n77,DE,007,"two\nlines"\n78,DE,,back\\slash',
    )
    Path(path, "c.csv.gz").write_bytes(gzip.compress(f"{HEADER}\nPacked,KR\n".encode()))
    records = load_csv(spark, path, str(tmp_path / "rejects"), id_column="own")
    assert_rows(
        records.select(ID, OWN_ID, NAME, COUNTRY),
        [
            (0, "0", "ox the firm", "NA"),
            (2, "2", "null", "US"),
            (4, "007", "two\nlines", "DE"),
            (5, "", "backslash", "DE"),
            (6, "6", "packed", "KR"),
        ],
    )
    assert not (tmp_path / "rejects").exists()


def test_load_csv_quarantines_rejected_files_and_malformed_records(spark, tmp_path):
    path = write_input_files(
        tmp_path, a=f'{HEADER}\n"cut off\nOx,US\na,b,c\n', b=f"{NAME},country\nOx,US\n"
    )
    assert_rows(
        load_csv(spark, path, str(tmp_path / "rejects")).select(ID, NAME), [(0, "ox")]
    )
    malformed = spark.read.json(str(tmp_path / "rejects/malformed_records"))
    assert_rows(malformed.select(LINE, TEXT), [(2, '"cut off'), (4, "a,b,c")])
    rejected_file = spark.read.json(str(tmp_path / "rejects/refused_files")).first()
    assert rejected_file.file_id.endswith(
        "b.csv"
    ) and rejected_file.missing_columns == [COUNTRY]
    with pytest.raises(ValueError, match="2 malformed records"):
        load_csv(spark, path, str(tmp_path / "rejects"), strict=True)


def test_load_csv_raises_missing_column_error_when_all_files_are_rejected(
    spark, tmp_path
):
    with pytest.raises(ValueError, match=f"a.csv lacks required columns: {NAME}"):
        load_csv(
            spark,
            write_input_files(tmp_path, a=f"name,{COUNTRY}\nOx,US\n"),
            str(tmp_path / "rejects"),
        )


@pytest.mark.parametrize(
    "records",
    [
        ['"ends with a break\n",US', "plain,US", '"\nstarts with one",US'],
        ['"ends with a break\n",US', "plain,US", 'pipes 5",US'],
        ['"one\ntwo","three\n\nfour"', '"cut off', "plain,US", '"quoted",US'],
        ['"a""\n""b",US', '"never closed'],
    ],
)
def test_quoted_newlines_and_unclosed_quotes_do_not_affect_adjacent_records(
    spark, tmp_path, records
):
    assert read_record_texts(spark, tmp_path, "\n".join(records)) == records


def reference_split_records(content: str) -> list[str]:
    """Split CSV content into records at line endings outside well-formed quoted fields."""
    field = r'(?:"(?:[^"]|"")*+"(?=[,\r\n]|\Z)|[^,\r\n]*)'
    return re.findall(rf"(?!\Z)({field}(?:,{field})*)(?:\r\n|\r|\n|\Z)", content)


def test_split_reads_match_reference_on_random_quotes_and_line_endings(spark, tmp_path):
    rng = random.Random(1)
    tokens = ['"', '""', ",", "a", "\n", "\r\n", "\r", '"\n', '\n",']
    weights = {f"f{n:02}": [rng.random() ** 3 for _ in tokens] for n in range(30)}
    contents = {
        name: "h\n" + "".join(rng.choices(tokens, weights[name], k=250))
        for name in weights
    }
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": 120,
        "spark.sql.files.maxPartitionNum": 7,
    }
    with configured(spark, small_splits_conf):
        lines = collect_tuples(
            read_csv_lines(spark, write_input_files(tmp_path, **contents)).orderBy(
                FILE, LINE
            )
        )
    expected = [
        (name, record)
        for name in contents
        for record in reference_split_records(contents[name])
    ]
    assert [(Path(file).stem, text) for file, _, text, _ in lines] == expected


def test_long_multiline_fields_are_preserved_and_unclosed_quote_rejects_one_record(
    spark, tmp_path
):
    remarks = [
        "\n".join(f"note {n},SEE FILE" for n in range(num_lines))
        for num_lines in (51, 5_000)
    ]
    rows = [[NAME, COUNTRY, "remark"], *(["acme", "US", text] for text in remarks)]
    rows.append(["ox", "DE", ""])
    csv.writer(content := io.StringIO()).writerows(rows)
    path = write_input_files(
        tmp_path, a=content.getvalue() + '"never closed\n' + "later,FI\n" * 3_000
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        lines = collect_tuples(read_csv_lines(spark, path).orderBy(LINE).select(TEXT))
        records = load_csv(spark, path, str(tmp_path / "rejects"))
    assert list(csv.reader(text for (text,) in lines[:4])) == rows
    assert_rows(
        records.select(ID, NAME), enumerate(["acme", "acme", "ox", *["later"] * 3_000])
    )


def test_load_csv_handles_cr_line_endings_and_blank_lines_before_header(
    spark, tmp_path
):
    path = write_input_files(
        tmp_path, a=f'{HEADER}\r"o\rx",US\rbee,DE\r', b=f"\n \r\n{HEADER}\ncat,FI\n"
    )
    expected = [(0, "o\rx"), (1, "bee"), (2, "cat")]
    rejects_path = str(tmp_path / "rejects")
    assert_rows(load_csv(spark, path, rejects_path).select(ID, NAME), expected)
    strict_header_records = load_csv(
        spark, path, rejects_path, header_on_first_line=True
    )
    assert_rows(strict_header_records.select(ID, NAME), expected[:2])


def test_load_csv_materializes_input_twice_and_assigns_ids_without_global_sort(
    spark, tmp_path, monkeypatch
):
    writes = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        writes.append((spark.read.parquet(path).count(), get_query_plan(writer._df)))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(csv_delivery, "_LINES_PER_RUN", 64)
    body = "".join(f"firm {n},US\n" + "\n" * (n % 7 == 0) for n in range(500))
    path = write_input_files(
        tmp_path, a=f"{HEADER}\n{body}", b=f'{HEADER}\n"firm\n500",US\n'
    )
    records = load_csv(spark, path, str(tmp_path / "rejects"))
    assert_rows(
        records.select(ID, F.substring(NAME, 6, 9).cast("int")), enumerate(range(501))
    )
    assert sum(row_count > 100 for row_count, _ in writes) == 2
    assert not any("rangepartitioning" in plan for _, plan in writes)


def test_split_read_of_large_file_matches_csv_parser(spark, tmp_path):
    rows = [
        [f"firm {n}" + ['\n"x",\n', "", "\r\ny", ""][n % 4], "US"] for n in range(600)
    ]
    csv.writer(content := io.StringIO()).writerows(rows)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1_500}):
        records = read_record_texts(spark, tmp_path, content.getvalue())
    assert list(csv.reader(records)) == rows


def test_result_csv_is_sorted_and_round_trips(spark, tmp_path, odd_records):
    result = attach_representatives(
        odd_records.withColumn(CLUSTER, F.pmod(ID, F.lit(9)))
    )
    with configured(spark, _NO_COALESCE_CONF):
        write_result_csv(result, str(tmp_path / "out"))
    assert_rows(read_result_csv(spark, str(tmp_path / "out")), collect_tuples(result))

    sort_keys = []
    part_files = sorted((tmp_path / "out").glob("part-*"))
    for part_file in part_files:
        header, *rows = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
        assert tuple(header) == RESULT_COLUMNS
        sort_keys += [
            (int(cluster_id), -len(name), int(record_id))
            for cluster_id, record_id, name, *_ in rows
        ]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)


def test_numeric_looking_values_round_trip_as_strings(spark, tmp_path):
    members = make_records_df(spark, [("007", "1e3", "000")], "string").withColumn(
        CLUSTER, F.col(ID)
    )
    write_result_csv(attach_representatives(members), str(tmp_path / "out"))
    actual = read_result_csv(spark, str(tmp_path / "out"), text_ids=True)
    assert_rows(actual, [("007", "007", "1e3", "000", "1e3", "000", True)])


def test_read_result_csv_infers_schema_across_all_splits(spark, tmp_path):
    header = (CLUSTER, ID, NAME, "score", "flag", "serial", "unused")
    rows = [(n, n, f'a "b",\n{n}\r\n', n, n % 2 == 0, str(n), None) for n in range(400)]
    rows.append((None, 2**40, "null", 0.5, None, str(2**70), None))
    with open(tmp_path / "result.csv", "w", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 4_000}):
        actual = read_result_csv(spark, str(tmp_path))
    expected_types = [
        "int",
        "bigint",
        "string",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert actual.dtypes == list(zip(header, expected_types))
    assert_rows(actual, rows)


@pytest.mark.parametrize(
    ("second_file", "complaint"),
    [("a,c\n1,2\n", "same header"), ("a,b\n1\n", "does not fit")],
)
def test_read_result_csv_rejects_malformed_files(
    spark, tmp_path, second_file, complaint
):
    # The second file deliberately has a mismatched header or a missing field.
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text(second_file)
    with pytest.raises(Exception, match=complaint):
        read_result_csv(spark, str(tmp_path))
