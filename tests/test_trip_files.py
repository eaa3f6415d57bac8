import csv
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.functions.csv_fields import matches_fast_path, split_fields
from meterline.jobs.quality import validate_files
from meterline.operators.file_audit import infer_schemas
from meterline.schema import TRIP_FIELDS, TRIP_SCHEMA
from meterline.session import get_checkpoint_dir
from meterline.sources.csv import read_trip_csv, write_trip_csv
from meterline.sources.file_lines import read_file_lines
from meterline.sources.stored import find_paths
from meterline.sources.trip_files import (
    CsvOptions,
    TripFiles,
    parse_lines,
    cast_to_trip_schema,
)
from tests.support import (
    CSV_HEADER,
    assert_rows_equal,
    make_csv_line,
    make_file_rows,
    create_table_df,
    get_physical_plan,
    settings,
    make_trip,
)

# (field name, raw text, expected parsed value). The malformed inputs are synthetic.
FIELD_PARSING_CASES = [
    ("vendorid", "+2", 2),
    ("vendorid", "-2147483648", -(2**31)),
    *(
        ("vendorid", text, None)
        for text in ("2147483648", "1.0", " 1", "1e1", "٣", "two", "")
    ),
    ("trip_distance", ".5", 0.5),
    ("trip_distance", '"-2.5e-1"', -0.25),
    *(
        ("fare_amount", text, None)
        for text in (
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x1p3",
            "$7",
            "1.2.3",
            '"4,30"',
            ".",
            "-",
        )
    ),
    (
        "tpep_pickup_datetime",
        '"2016-02-29 23:59:59"',
        datetime(2016, 2, 29, 23, 59, 59),
    ),
    *(
        ("tpep_pickup_datetime", text, None)
        for text in (
            *(
                "2015-02-29 08:00:00",
                "2016-02-01",
                "2016-02-01T08:00:00",
                "2016-2-1 8:00:00",
            ),
            *("2016-02-01 24:00:00", "2016-02-01 08:00:60", "0000-00-00 00:00:00"),
        )
    ),
    ("store_and_fwd_flag", " n ", " n "),
    ("store_and_fwd_flag", '"a,b"', "a,b"),
    ("store_and_fwd_flag", 'a"b', 'a"b'),
    ("store_and_fwd_flag", '""', None),
    ("total_amount", "", None),
]


def create_file_lines_df(spark, files):
    return create_table_df(spark, "trip_file_lines", make_file_rows(files))


def write_files(directory, files) -> str:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text("".join(f"{line}\r\n" for line in lines))
    return str(directory)


def test_split_fields_matches_stdlib_csv_reader(spark):
    rng = random.Random(3)
    sample_fields = ["", "a", " b ", '"c,d"', '""', '","', "é", 'x"y']
    lines = [
        ",".join(rng.choices(sample_fields, k=rng.randint(2, 6))) for _ in range(200)
    ]
    lines.append(",".join(['"long, quoted"'] * 5000))
    lines_df = create_local_df(spark, zip(lines), "line string")
    actual = [
        fields for (fields,) in lines_df.select(split_fields(F.col("line"))).collect()
    ]
    assert actual == list(csv.reader(lines))


def test_unparseable_field_is_null_without_affecting_other_fields(spark):
    lines = [make_csv_line(**{name: text}) for name, text, _ in FIELD_PARSING_CASES]
    rows = parse_lines(create_file_lines_df(spark, {"f": lines})).collect()
    assert [row.asDict() for row in rows] == [
        make_trip(**{name: value}) for name, _, value in FIELD_PARSING_CASES
    ]


def test_keeps_malformed_lines_and_drops_blank_lines(spark):
    data_lines = [
        "2",
        make_csv_line() + ",9,9",
        "junk",
        "",
        "  ",
        make_csv_line(),
        make_csv_line(),
    ]
    trips = TripFiles.open(
        create_file_lines_df(spark, {"f": [CSV_HEADER, *data_lines]})
    ).trips()
    assert_rows_equal(
        trips, [(2, *[None] * 18), [None] * 19, *[tuple(make_trip().values())] * 3]
    )


@pytest.mark.parametrize(
    "pattern, chosen",
    [
        ("t_1*.csv", ["a/t_1.csv", "t_12.csv"]),
        ("t?1.csv", ["a/t_1.csv", "a/tx1.csv"]),
        ("t", []),
    ],
)
def test_glob_matches_only_the_full_basename(spark, pattern, chosen):
    paths = [
        "a/t_1.csv",
        "t_12.csv",
        "a/tx1.csv",
        "a/T_1.csv",
        "t_1.csv.tmp",
        "t_1/a.csv",
    ]
    trip_files = TripFiles.open(
        create_file_lines_df(spark, dict.fromkeys(paths, [CSV_HEADER])), pattern
    )
    assert_rows_equal(trip_files.catalog.select("file_path"), zip(chosen))


def test_validation_quarantines_lines_and_lists_rejected_files(spark, tmp_path, caplog):
    files = {
        "ok": [CSV_HEADER, make_csv_line(), " ", "1,2", make_csv_line(extra="?")],
        "bare": [make_csv_line()],
    }
    output = validate_files(create_file_lines_df(spark, files), str(tmp_path))
    assert_rows_equal(
        output["quarantine"],
        [
            ("ok", 4, "1,2", "wrong_width"),
            ("ok", 5, make_csv_line(extra="?"), "unreadable"),
        ],
    )
    assert_rows_equal(output["refused_files"], [("bare",)])
    assert_rows_equal(
        output["summary"],
        [("ok", True, 5, 1, 1, 1, 1), ("bare", False, 1, *[None] * 4)],
    )
    assert (
        f"Refused 1 files for their header; see {tmp_path}/refused_files" in caplog.text
    )


def test_single_incompatible_value_widens_inferred_type(spark):
    timestamp = "2016-02-01 08:00:00"
    lines = [
        "a,b,c,d,e,f,g",
        f"1,1,1,{timestamp},{timestamp},,1",
        f"2,{2**31},{2**63},,1,, 1,extra",
    ]
    columns = (
        infer_schemas(create_file_lines_df(spark, {"f": lines}))
        .orderBy("field_no")
        .collect()
    )
    expected_types = [
        "int",
        "bigint",
        "double",
        "timestamp",
        "string",
        "string",
        "string",
    ]
    assert [row.inferred_type for row in columns] == expected_types
    assert [row.filled for row in columns] == [2, 2, 2, 1, 2, 0, 2]


def test_read_file_lines_numbers_lines_across_input_splits(spark, tmp_path):
    files = {
        "a b/big[1].csv": [f"line {i}" * (i % 4) for i in range(300)],
        "small.csv": ["x"],
    }
    directory = write_files(tmp_path, files | {"other.txt": ["y"]})
    checkpoints_before = find_paths(spark, f"{get_checkpoint_dir(spark)}/*")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df, _ = read_file_lines(spark, directory, "*.csv")
    assert "Exchange hashpartitioning" not in get_physical_plan(lines_df)
    assert find_paths(spark, f"{get_checkpoint_dir(spark)}/*") == checkpoints_before
    relative_path = F.substring_index(F.url_decode("file_path"), f"{directory}/", -1)
    assert_rows_equal(
        lines_df.withColumn("file_path", relative_path),
        [[*r.values()] for r in make_file_rows(files)],
    )
    assert read_file_lines(spark, directory, known=lines_df).lines.select(
        "line_text"
    ).collect() == [("y",)]
    assert read_file_lines(spark, directory, "*.csv", known=lines_df).files.isEmpty()
    assert TripFiles.open(directory, "*.none").trips().isEmpty()


@pytest.mark.parametrize("infer_schema", [False, True])
def test_csv_round_trip(spark, tmp_path, infer_schema):
    dst_gap_time = datetime(2016, 3, 13, 2, 30)
    edge_case_trip = make_trip(
        store_and_fwd_flag=' "N",', extra=None, tpep_pickup_datetime=dst_gap_time
    )
    trips = create_table_df(
        spark, "yellow_trips", [make_trip(), make_trip(), edge_case_trip]
    ).select(*TRIP_FIELDS)
    write_trip_csv(trips, f"{tmp_path}/out")
    reloaded_df = read_trip_csv(spark, f"{tmp_path}/out/*.csv", infer_schema)
    assert reloaded_df.schema == TRIP_SCHEMA
    assert_rows_equal(reloaded_df, trips.collect(), tolerance=0)


def test_read_trip_csv_rejects_reordered_header(spark, tmp_path):
    directory = write_files(
        tmp_path, {"f.csv": [",".join(reversed(TRIP_FIELDS)), make_csv_line()]}
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_trip_csv(spark, directory).collect()


def test_every_rejected_file_is_reported(spark, caplog):
    files = {f"bad_{i}": ["no header"] for i in range(50)}
    TripFiles.open(
        create_file_lines_df(spark, files | {"good": [CSV_HEADER]})
    ).report_refused()
    [message] = (
        line for line in caplog.messages if line.startswith("Refused 50 files")
    )
    assert_rows_equal(spark.read.parquet(message.split()[-1]), zip(files))


def test_fast_path_accepts_only_valid_dates(spark):
    dates = spark.range(100 * 14 * 33).selectExpr(
        "format_string('20%02d-%02d-%02d 08:00:00', id % 100, id DIV 100 % 14, id DIV 1400) AS text"
    )
    is_valid = F.col("text").try_cast("timestamp_ntz").isNotNull()
    assert dates.filter(
        matches_fast_path(F.col("text"), ["timestamp_ntz"]) != is_valid
    ).isEmpty()


@pytest.mark.parametrize("sep", [",", "|", "\t"])
def test_layout_is_detected_per_file(spark, sep):
    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    malformed_line = make_csv_line(extra="?", store_and_fwd_flag='"N"')
    files = {
        "usual": [CSV_HEADER.upper(), malformed_line, " "],
        "reordered": [
            reverse_fields(CSV_HEADER).replace("extra", '"extra"'),
            reverse_fields(malformed_line) + ",9",
        ],
        "headless": [malformed_line],
        "incomplete": [CSV_HEADER.replace("extra", "vendorid"), malformed_line],
    }
    files = {
        name: [line.replace(",", sep) for line in lines]
        for name, lines in files.items()
    }
    trip_files = TripFiles.open(
        create_file_lines_df(spark, files), options=CsvOptions(sep, "per_file")
    )
    expected_metadata = [
        ("usual", 2, "headed"),
        ("reordered", 2, "headed"),
        ("headless", 1, "headless"),
    ]
    expected = [
        (*metadata, *make_trip(extra=None).values()) for metadata in expected_metadata
    ]
    assert_rows_equal(trip_files.trips("file_path", "line_no", "layout"), expected)
    assert_rows_equal(trip_files.refused(), [("incomplete",)])


def test_schema_inference_preserves_values_outside_fixed_schema(spark):
    lines = [
        make_csv_line(passenger_count="2.0", extra="free"),
        make_csv_line(vendorid=2**31, mta_tax=1),
    ]
    options = CsvOptions(header="absent", types="inferred")
    trips = TripFiles.open(
        create_file_lines_df(spark, {"f": lines}), options=options
    ).trips()
    widened_types = {
        "vendorid": "bigint",
        "passenger_count": "double",
        "extra": "string",
    }
    assert (
        dict(trips.dtypes)
        == {f.name: f.dataType.simpleString() for f in TRIP_SCHEMA} | widened_types
    )
    expected = [
        make_trip(passenger_count=2, extra=None),
        make_trip(vendorid=None, mta_tax=1),
    ]
    assert [row.asDict() for row in cast_to_trip_schema(trips).collect()] == expected
    with pytest.raises(ValueError, match="none of"):
        CsvOptions(header="maybe")
