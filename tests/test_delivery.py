"""Tests for reading CSV deliveries from disk. The malformed lines are synthetic."""

import gzip

import pytest

from shelfrank.errors import MissingColumnError
from shelfrank.sources.delivery import FEED_COLUMNS, Delivery, unpack_lines
from tests.compare import assert_same_rows


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'product_uid,value\r\n1,"3"" nail, zinc"\r\n2,\r\n'
    )
    (tmp_path / "b.csv").write_text(
        '\N{BYTE ORDER MARK}"value",x,product_uid\n a\\,,""', "utf-8"
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"product_uid,value\n4,packed\n"))
    records = Delivery.from_files(spark, {"attributes": str(tmp_path)}).records(
        "attributes"
    )
    expected = [("1", '3" nail, zinc'), ("2", None), (None, " a\\"), ("4", "packed")]
    assert_same_rows(records, expected)


def test_rejected_line_numbers_are_preserved_across_partitions(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    lines = ["product_uid,value", *(f"{line_id},sound" for line_id in range(2, 901))]
    bad_lines = {
        2: ("blank", ""),
        300: ("repeated_header", lines[0]),
        301: ("malformed", '1,3" nail'),
        900: ("wrong_width", "1;2"),
    }
    for line_id, (_, text) in bad_lines.items():
        lines[line_id - 1] = text
    (tmp_path / "long.csv").write_text("\n".join(lines))
    delivery = Delivery.from_files(spark, {"attributes": str(tmp_path / "long.csv")})
    rejected_df = delivery.rejected().select("line_id", "reason", "line_text")
    assert_same_rows(
        rejected_df, [(line_id, *details) for line_id, details in bad_lines.items()]
    )
    assert delivery.records("attributes").count() == 899 - len(bad_lines)


def test_long_field_is_not_truncated(spark, tmp_path):
    text = 'a "b", ' * 200_000
    escaped = text.replace('"', '""')
    lines = [
        "product_uid,product_description",
        f'1,"{escaped}"',
        f'2,"{escaped}',
        "," * 100_000,
    ]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    delivery = Delivery.from_files(spark, {"descriptions": str(tmp_path)})
    assert delivery.records("descriptions").collect() == [("1", text)]


def test_feed_without_any_valid_header_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("product_uid,text\n1,x\n")
    with pytest.raises(MissingColumnError, match="value"):
        Delivery.from_files(spark, {"attributes": str(tmp_path)}).require_columns()
    (tmp_path / "b.csv").write_text("product_uid,value\n")
    Delivery.from_files(spark, {"attributes": str(tmp_path)}).require_columns()


def test_unpacked_files_match_source_lines(spark, tables, tmp_path):
    lines_df = tables.table("csv_lines")
    lines_df = lines_df.filter(lines_df.feed.isin(*FEED_COLUMNS))
    feed_dirs = unpack_lines(lines_df, f"{tmp_path}/delivery", lines_per_file=100)
    from_files = Delivery.from_files(spark, feed_dirs)
    from_lines = Delivery.from_lines(lines_df)
    for feed in FEED_COLUMNS:
        assert_same_rows(from_files.records(feed), from_lines.records(feed))
    reasons = [
        source.rejected().select("feed", "reason")
        for source in (from_files, from_lines)
    ]
    assert_same_rows(*reasons)
