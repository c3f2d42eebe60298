import csv
import io
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coldtrail.jobs.dashboard import publish
from coldtrail.jobs.export import read_exported_records, write_exports
from coldtrail.sources import schemas
from coldtrail.storage.location import Location
from coldtrail.storage.warehouse import Warehouse
from tests.support import make_df, to_dict

SPECIAL_CHARS_TEXT = ' "a", b\\\nç '


def read_export(path):
    """Read an export's part files with Python's CSV reader, independently of Spark."""
    records = []
    for part in sorted(path.glob("part-*")):
        with open(part, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@pytest.fixture
def relations(spark):
    campaigns = [
        ("later", *[None] * 6),
        ("first", SPECIAL_CHARS_TEXT, None, None, 2, date(2026, 9, 1), "private"),
    ]
    return {
        "dim_campaign": make_df(spark, schemas.CAMPAIGNS, campaigns),
        "mart_weekly_funnel": make_df(spark, "week_start date, emails_sent bigint", []),
        "mart_reply_rate_by_message_type": make_df(
            spark,
            "message_type string, reply_rate double, first_sent_on date",
            [("a", 0.0005, None)],
        ),
        "mart_ml_training_set": spark.range(500).selectExpr(
            "string(id) AS slug",
            "DATE '2026-09-01' - int(id) AS sent_on",
            "id = 0 AS replied",
        ),
    }


@pytest.fixture
def joining_file_system(spark):
    """Use Hadoop's RawLocalFileSystem, which has no checksums and supports concat."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    overrides = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for key, value in overrides.items():
        hadoop_conf.set(key, value)
    yield
    for key in overrides:
        hadoop_conf.unset(key)


@pytest.fixture
def streamed(monkeypatch):
    """Record the files that Location.write_text streams into a target file during a test."""
    files, write_text = [], Location.write_text

    def write_text_spy(target, text, followed_by=()):
        files.extend(followed_by)
        write_text(target, text, followed_by)

    monkeypatch.setattr(Location, "write_text", write_text_spy)
    return files


def assert_published_matches_parts(relations, folder):
    warehouse = Warehouse(folder / "warehouse")
    for name, df in relations.items():
        warehouse.replace(name, df)
    files = publish(folder.spark, warehouse.root.path, (folder / "out").path)
    parts_dir = Path(write_exports(relations, folder / "parts").path)
    assert len(list(parts_dir.glob("mart_ml_training_set.csv/part-*"))) > 1
    assert {
        path.stem for path in Path(folder.path).glob("out/[!.]*")
    } == relations.keys()
    assert (
        folder / "out" / "mart_weekly_funnel.csv"
    ).read_text() == "week_start,emails_sent\n"
    for file in files:
        assert list(csv.DictReader(io.StringIO(file.read_text()))) == read_export(
            parts_dir / file.name
        )


def test_exports_are_sorted_standard_csv_and_replace_previous_exports(
    relations, folder, tmp_path, no_coalescing
):
    write_exports({name: df.union(df) for name, df in relations.items()}, folder)
    export_dir = write_exports(relations, folder)
    latest_dir = tmp_path / (tmp_path / "LATEST").read_text()

    assert [
        list(record.values()) for record in read_export(latest_dir / "dim_campaign.csv")
    ] == [
        ["first", SPECIAL_CHARS_TEXT, "", "", "2", "2026-09-01"],
        ["later", "", "", "", "", ""],
    ]
    assert (
        read_export(latest_dir / "mart_reply_rate_by_message_type.csv")[0]["reply_rate"]
        == "0.0005"
    )
    training = read_export(latest_dir / "mart_ml_training_set.csv")
    assert [record["slug"] for record in training] == [
        str(number) for number in reversed(range(500))
    ]
    assert training[-1] == {"slug": "0", "sent_on": "2026-09-01", "replied": "true"}

    exported_df = read_exported_records(relations, export_dir).filter(
        "export_name = 'mart_ml_training_set'"
    )
    assert to_dict(exported_df, "position", "row_key") == {
        n: record["slug"] for n, record in enumerate(training, 1)
    }


def test_publish_writes_complete_exports_to_fixed_paths(
    spark, relations, folder, tmp_path, no_coalescing
):
    warehouse = Warehouse(folder / "warehouse")

    def read_published_files():
        return {
            path.stem: path.read_bytes() for path in (tmp_path / "out").glob("[!.]*")
        }

    def publish_and_read(**tables):
        for name, df in tables.items():
            warehouse.replace(name, df)
        publish(spark, warehouse.root.path, f"{tmp_path}/out")
        return read_published_files()

    publish_and_read(**{name: df.union(df) for name, df in relations.items()})
    files = publish_and_read(**relations)
    parts_dir = write_exports(relations, folder / "parts")
    assert (
        files.keys() == relations.keys()
        and files["mart_weekly_funnel"] == b"week_start,emails_sent\n"
    )
    for name, content in files.items():
        assert list(csv.DictReader(io.StringIO(content.decode()))) == read_export(
            Path(parts_dir.path) / f"{name}.csv"
        )
    assert publish_and_read() == files

    unsupported_df = relations["mart_ml_training_set"].withColumn(
        "replied", F.array("replied")
    )
    with pytest.raises(Exception, match="UNSUPPORTED_DATA_TYPE"):
        publish_and_read(
            dim_campaign=relations["dim_campaign"].limit(1),
            mart_ml_training_set=unsupported_df,
        )
    assert read_published_files() == files


def test_publish_uses_native_concat_when_supported(
    relations, folder, no_coalescing, joining_file_system, streamed
):
    assert_published_matches_parts(relations, folder)
    assert not streamed


def test_publish_falls_back_to_streaming_when_concat_fails(
    relations, folder, no_coalescing, streamed, monkeypatch
):
    monkeypatch.setattr(Location, "can_concatenate", lambda location: True)
    assert_published_matches_parts(relations, folder)
    assert streamed
