"""Tests for input file ingestion. The malformed lines and records are synthetic."""

import csv
import itertools
import random

import pyarrow as pa
import pytest

from maltmatch.functions.text import parse_csv_fields
from maltmatch.plans.ingest import load_catalog, load_ratings, load_reviews
from maltmatch.sources.csv_records import assemble_records
from maltmatch.sources.lines import read_lines
from maltmatch.sources.tables import OutputDirectory
from tests.brute_force import split_csv_records, read_reviews
from tests.helpers import (
    SMALL_BATCH_CONF,
    Traffic,
    assert_same_rows,
    capture_write_metrics,
    read_pandas,
    override_spark_conf,
)

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 400,
    "spark.sql.files.openCostInBytes": 1,
}
HEADER = (
    "beerid,beer_name,review_profilename,review_overall,review_aroma,review_appearance,"
    "review_palate,review_taste"
)


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    files = {"a": range(20), "b": range(20, 600), "c": range(600, 700)}
    for name, numbers in files.items():
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    with override_spark_conf(spark, SMALL_SPLIT_CONF):
        rows = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [int(row.line) for row in rows] == list(range(700))
    assert len({row.seq.split for row in rows}) > 3


def test_parse_csv_fields_matches_strict_parser_on_all_short_records(spark):
    def parse_strict(record: str) -> list[str] | None:
        try:
            return next(csv.reader([record], strict=True))
        except csv.Error:
            return None

    records = [
        "".join(x) for n in range(1, 8) for x in itertools.product('a,"', repeat=n)
    ]
    df = spark.createDataFrame(pa.table({"record": records}))
    actual = dict(df.select("record", parse_csv_fields(df.record)).collect())
    assert actual == {record: parse_strict(record) for record in records}


def test_every_rating_line_is_accepted_or_quarantined(spark, tmp_path):
    valid_lines = [
        "5,4,3,2,1,007,9\r",
        ' 4 ,+3.,.5,35e-1,-0,guest, 9,"extra',
        "9,0,0,0,0,a\rb,1",
    ]
    invalid_lines = {
        "": "blank_line",
        "\r": "blank_line",
        "4;4;4;4;4;1;9": "too_few_fields",
        "NaN,4,4,4,4,1,9": "bad_overall",
        "4,4d,4,4,4,1,9": "bad_aroma",
        '4,4,"4",4,4,1,9': "bad_appearance",
        "4,4,4,1e999,4,1,9": "bad_palate",
        "4,4,4,4,,1,9": "bad_taste",
        "4,4,4,4,4,,9": "bad_user_id",
        "4,4,4,4,4,1,\r": "bad_beer_id",
    }
    (tmp_path / "ratings.csv").write_bytes(
        "\n".join([*invalid_lines, *valid_lines]).encode()
    )
    output = OutputDirectory(spark)
    ratings_df = load_ratings(spark, str(tmp_path), output.folder)
    assert [tuple(row)[1:] for row in sorted(ratings_df.collect())] == [
        (5, 4, 3, 2, 1, "007", "9"),
        (4, 3, 0.5, 3.5, 0, "guest", " 9"),
        (9, 0, 0, 0, 0, "a\rb", "1"),
    ]
    assert_same_rows(
        output.table("ratings_quarantine").read().drop("seq"),
        list(invalid_lines.items()),
    )


def test_catalog_parses_quoted_fields_and_keeps_latest_entry(spark, tmp_path):
    valid_lines = [
        "9,Old Name",
        '20,"Stout, ""Oak"""',
        '30,6" Ale,cut',
        " 009 , Pale ",
        "40,Named",
        "40",
    ]
    invalid_lines = {
        "beer_id,beer_name": "bad_beer_id",
        '50,"Open': "broken_quoting",
        "": "blank_line",
    }
    (tmp_path / "catalog.csv").write_bytes(
        "".join(f"{x}\r\n" for x in [*valid_lines, *invalid_lines]).encode()
    )
    output = OutputDirectory(spark)
    assert_same_rows(
        load_catalog(spark, str(tmp_path), output.folder),
        [(9, " Pale "), (20, 'Stout, "Oak"'), (30, '6" Ale'), (40, None)],
    )
    quarantine_df = output.table("catalog_quarantine").read().drop("seq")
    assert_same_rows(
        quarantine_df, [(f"{line}\r", reason) for line, reason in invalid_lines.items()]
    )


@pytest.mark.parametrize("splits", [{}, SMALL_SPLIT_CONF], ids=["whole", "split"])
def test_load_reviews_matches_reference_csv_parser(spark, odd_dir, tmp_path, splits):
    long_name = "a line, quoted\n" * 200
    contents = [
        *read_pandas(odd_dir, "review_files").content,
        f'\n{HEADER}\n1,"{long_name}",x,1,2,3,4,5\n2,After,x,1,2,3,4,5'.encode(),
    ]
    expected = []
    for file_index, content in enumerate(contents):
        (tmp_path / f"{file_index}.csv").write_bytes(content)
        expected += [(f"{file_index}.csv", *row) for row in read_reviews(content)]
    with override_spark_conf(spark, splits):
        reviews_df = load_reviews(spark, str(tmp_path))
    actual = reviews_df.selectExpr(
        "substring_index(file, '/', -1) AS file", *reviews_df.columns[1:]
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("splits", [{}, SMALL_SPLIT_CONF], ids=["whole", "split"])
def test_stray_or_unclosed_quote_does_not_affect_other_lines(spark, tmp_path, splits):
    stray_quote_names = {1: '12" Stout'}
    unclosed_quote_names = {1: '"Open', 700: '"Two,\nlines"', 900: '"Open again'}
    for filename, names in {
        "stray": stray_quote_names,
        "unclosed": unclosed_quote_names,
    }.items():
        records = [f"{i},{names.get(i, 'P')},x,1,2,3,4,5" for i in range(1000)]
        (tmp_path / filename).write_text("\n".join([HEADER, *records]))
    output = OutputDirectory(spark)
    with override_spark_conf(spark, splits):
        reviews_df = load_reviews(spark, str(tmp_path), output.folder)
    expected = [("stray", i + 1, i, stray_quote_names.get(i, "P")) for i in range(1000)]
    valid_ids = (i for i in range(1000) if i not in (1, 900))
    expected += [
        ("unclosed", i + 1, i, "Two,\nlines" if i == 700 else "P") for i in valid_ids
    ]
    actual = reviews_df.selectExpr(
        "substring_index(file, '/', -1)", *reviews_df.columns[1:4]
    )
    assert_same_rows(actual, expected)
    quarantine_df = (
        output.table("reviews_quarantine").read().select("record_no", "reason")
    )
    assert_same_rows(quarantine_df, [(2, "broken_quoting"), (901, "broken_quoting")])


def test_unclosed_quote_does_not_shuffle_lines_from_other_files(spark, tmp_path):
    (tmp_path / "bad").write_text(f'{HEADER}\n1,"Open\n' + "2,Plain\n" * 40)
    for name in "abc":
        (tmp_path / name).write_text(f"{HEADER}\n" + '3,"Quoted, and closed"\n' * 3000)
    with capture_write_metrics() as metrics:
        _, records_df = assemble_records(read_lines(spark, str(tmp_path)))
    metrics.append(Traffic.of(records_df))
    assert metrics[-1].rows == 41 + 9000
    assert (
        max(shuffled_rows for step in metrics for shuffled_rows in step.shuffles)
        == 41 + 4
    )


def test_randomly_quoted_records_match_reference_across_splits_and_batches(
    spark, tmp_path
):
    rng, expected = random.Random(0), []
    # With a low quote weight, quoted fields span several splits and some are never closed.
    for filename, quote_weight in zip(
        "abcdefghijklmn", [2] * 6 + [0.2] * 2 + [0.005] * 6
    ):
        sizes = [rng.randint(0, 4) for _ in range(400 if quote_weight > 0.1 else 1200)]
        lines = [
            "".join(rng.choices('a,"', [1, 1, quote_weight], k=size)) for size in sizes
        ]
        (tmp_path / filename).write_text("\n".join(lines) + "\n")
        expected += [
            (filename, *record) for record in enumerate(split_csv_records(lines))
        ]
    with override_spark_conf(spark, SMALL_SPLIT_CONF | SMALL_BATCH_CONF):
        headers_df, records_df = assemble_records(read_lines(spark, str(tmp_path)))
    actual = headers_df.union(records_df).selectExpr(
        "substring_index(file, '/', -1)", "record_no", "line"
    )
    assert_same_rows(actual, expected)


def test_invalid_review_files_and_records_are_reported(spark, tmp_path):
    invalid_records = {
        "1,Short,x,1,2": "wrong_field_count",
        "n/a,Pale,x,1,2,3,4,5": "bad_beer_id",
        "1,Pale,,1,2,3,4,5": "bad_profile_name",
        "1,Pale,x,1,2,3,4,NaN": "bad_taste",
        '1,"Never closed,x,1,2,3,4,5': "broken_quoting",
    }
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *invalid_records]))
    (tmp_path / "b.csv").write_text(
        HEADER.replace("review_aroma", "aroma") + "\n1,P,x,1,2,3,4,5"
    )
    output = OutputDirectory(spark)
    assert load_reviews(spark, str(tmp_path), output.folder).isEmpty()
    quarantine_df = output.table("reviews_quarantine").read().drop("file")
    assert_same_rows(
        quarantine_df,
        [(i, *entry) for i, entry in enumerate(invalid_records.items(), 1)],
    )
    [rejected] = output.table("rejected_review_files").read().collect()
    assert rejected.file.endswith("b.csv") and rejected.missing_columns == [
        "review_aroma"
    ]
