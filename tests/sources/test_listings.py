"""Tests for reading CSV exports. All files, including the malformed ones, are synthetic."""

import random

from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, create_df, to_sorted_rows
from waymark import schemas
from waymark.sources.listings import RESTAURANTS, parse_exports, read_export_files


def make_file_rows(contents):
    return [
        {"file_name": name, "feed": "restaurants", "content": text}
        for name, text in contents.items()
    ]


def parse_restaurant_files(spark, contents):
    return parse_exports(
        create_df(spark, schemas.LISTING_FILES, make_file_rows(contents)), RESTAURANTS
    )


def test_maps_columns_by_header_and_preserves_text(spark):
    content = (
        '\N{ZERO WIDTH NO-BREAK SPACE}\r\nCity,"Restaurant Name",Restaurant ID\r\n'
        '" Giza ","Say ""hi"",\r\n\r\nfriend", 7 \r\n\n'
        'N/A,12" \\ pizza\n'
        '"null", NA,""\n'
        "a\rb"
    )
    parsed_df = parse_restaurant_files(spark, {"a": content})
    assert_same_rows(
        parsed_df.select(
            "record_number", "resturantid", "restaurant_name", "city", "area", "reason"
        ),
        [
            (1, 7, 'Say "hi",\r\n\r\nfriend', " Giza ", None, None),
            (2, None, '12" \\ pizza', None, None, None),
            (3, None, " NA", None, None, None),
            (4, None, None, "a\rb", None, None),
        ],
    )


def test_rejects_malformed_files_and_records_with_reason(spark):
    contents = {
        "unknown": "City,Notes\na,b",
        "repeated": "City,City",
        "unclosed": 'City\nfine\n"open""\nrest',
        "empty": "",
        "headed": "City\n",
        "mixed": "Restaurant ID,Latitude\n1,2,\nR-1,2\n1,north\n1,2",
    }
    assert_same_rows(
        parse_restaurant_files(spark, contents).select(
            "file_name", "record_number", "reason", "raw_text"
        ),
        [
            ("unknown", None, "unknown_header", contents["unknown"]),
            ("repeated", None, "repeated_header", contents["repeated"]),
            ("unclosed", None, "unclosed_quote", contents["unclosed"]),
            ("mixed", 1, "surplus_fields", "1,2,"),
            ("mixed", 2, "bad_resturantid", "R-1,2"),
            ("mixed", 3, "bad_latitude", "1,north"),
            ("mixed", 4, None, None),
        ],
    )


def test_long_field_is_not_truncated(spark):
    area = 'a "quoted", line\n' * 100_000
    escaped = area.replace('"', '""')
    assert (
        parse_restaurant_files(spark, {"long": f'Area\n"{escaped}"'}).first().area
        == area
    )


def test_random_input_matches_stdlib_csv_parser(spark):
    rng = random.Random(7)
    tokens = ['"', '""', ",", ",", "\n", "\r\n", " ", "a", "7", "NA", "\\", "م"]
    contents = {
        f"{i}.csv": "City,Area,Latitude\n"
        + "".join(rng.choices(tokens, k=rng.randrange(25)))
        for i in range(1500)
    }
    expected_rows, rejected_record_count, rejected_file_count = (
        brute_force.read_exports(make_file_rows(contents), RESTAURANTS)
    )
    parsed_rows = parse_restaurant_files(spark, contents).toArrow().to_pylist()
    assert [
        {name: row[name] for name in expected_rows[0]}
        for row in parsed_rows
        if not row["reason"]
    ] == expected_rows
    rejected_record_numbers = [
        row["record_number"] for row in parsed_rows if row["reason"]
    ]
    assert (
        len(rejected_record_numbers) - rejected_record_numbers.count(None),
        rejected_record_numbers.count(None),
    ) == (rejected_record_count, rejected_file_count)


def test_reads_files_from_disk(spark, tmp_path):
    (tmp_path / "a.csv").write_text("City\nالقاهرة\n", encoding="utf-8-sig")
    (tmp_path / "b.csv").write_text("Area,City\nx,Giza\n", encoding="utf-8")
    parsed_df = parse_exports(
        read_export_files(spark, str(tmp_path), RESTAURANTS), RESTAURANTS
    )
    assert [row.city for row in parsed_df.collect()] == ["القاهرة", "Giza"]


def test_split_and_chunked_reads_match_whole_file_reads(spark, tmp_path, configure):
    rng = random.Random(12)
    tokens = ['"', '""', ",", ",", "\n", "\n", "\r\n", "a", "7", "م"]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(60)]
    bodies += ['"two\nlines",x\n' * 3000, '12" pizza\n' * 500, '"open\n' + "x\n" * 500]
    contents = ["\n" * 9 + f"City,Area,Latitude\n{body}\n" for body in bodies] + [
        "",
        "Notes\n" + "x\n" * 50,
    ]
    for i, text in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    chunks_df = read_export_files(spark, str(tmp_path), RESTAURANTS, piece_lines=4)
    assert chunks_df.selectExpr("max(length(content))").first()[0] < 1000

    def collect_normalized_rows(parsed_df):
        basename_df = parsed_df.withColumn(
            "file_name", F.substring_index("file_name", "/", -1)
        )
        return set(
            to_sorted_rows(
                basename_df.withColumn(
                    "raw_text", F.expr("IF(record_number IS NULL, NULL, raw_text)")
                )
            )
        )

    whole_file_df = parse_restaurant_files(
        spark, {f"{i}.csv": text for i, text in enumerate(contents)}
    )
    assert collect_normalized_rows(
        parse_exports(chunks_df, RESTAURANTS)
    ) == collect_normalized_rows(whole_file_df)
