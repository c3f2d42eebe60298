import json
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from coldtrail.sources import formats, schemas
from tests.support import to_multiset, make_df

SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Characters that quoting and newline handling tend to drop, used to generate test strings.
SPECIAL_CHARS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "#",
    "'",
    "a",
    "é",
    "\U0001f600",
    "\x00",
    " ",
]


def make_special_char_rows(count, characters=SPECIAL_CHARS):
    rng = random.Random(1)

    def random_text():
        return rng.choice(
            [None, *("".join(rng.choices(characters, k=size)) for size in (0, 1, 2, 6))]
        )

    return [(random_text(), random_text()) for _ in range(count)]


@pytest.mark.parametrize("extension", ["json", "jsonl", "csv"])
def test_special_characters_round_trip(spark, tmp_path, extension):
    df = make_df(spark, "a string, b string", make_special_char_rows(2000))
    path = f"{tmp_path}/rows.{extension}"
    formats.write_file(df, path)
    assert to_multiset(formats.read_file(spark, path, df.schema)) == to_multiset(df)


def test_text_lines_are_not_quoted_or_trimmed(spark, tmp_path):
    lines = [
        row[:1]
        for row in make_special_char_rows(
            500, [c for c in SPECIAL_CHARS if c not in "\r\n"]
        )
    ]
    formats.write_file(make_df(spark, schemas.LOG, lines), f"{tmp_path}/log.txt")
    assert to_multiset(
        formats.read_file(spark, f"{tmp_path}/log.txt", schemas.LOG)
    ) == to_multiset((a or "",) for (a,) in lines)


def test_json_arrays_are_valid_and_within_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(formats, "BYTES_PER_JSON_ARRAY", 100)
    df = spark.range(0, 950, 1, 2).selectExpr("id", "nullif(id % 7, 0) AS load")
    formats.write_json_arrays(df, f"{tmp_path}/ids", partition_by=["load"])
    contents = [part.read_text() for part in (tmp_path / "ids").glob("*/part-*")]
    assert 85 < max(map(len, contents)) <= 100 and len(contents) < 140
    assert sorted(
        item["id"] for content in contents for item in json.loads(content)
    ) == list(range(950))
    assert to_multiset(
        formats.read_json_arrays(spark, f"{tmp_path}/ids", df.schema)
    ) == to_multiset(df)


def test_json_numbers_and_booleans_are_read_as_strings(spark, tmp_path):
    (tmp_path / "l.json").write_text(
        '[\n{"rating": 4.0, "reviews": 10, "pcd": true, "extra": 1},\n{}\n]'
    )
    df = formats.read_file(spark, f"{tmp_path}/l.json", schemas.LISTINGS)
    assert to_multiset(df.select("rating", "reviews", "pcd")) == to_multiset(
        [("4.0", "10", "true"), (None, None, None)]
    )


def test_reads_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(
        b"\xef\xbb\xbfmessage_type,campaign_id,touch_number\r\na,b,1\r\n"
    )
    assert formats.read_file(
        spark, f"{tmp_path}/t.csv", schemas.MESSAGE_TYPES
    ).collect() == [("a", "b", 1)]


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("wrong_header.csv", "campaign_id,message_type,touch_number\na,b,1\n"),
        ("missing_column.csv", "message_type,campaign_id\na,b\n"),
        ("short_record.csv", "message_type,campaign_id,touch_number\na,b\n"),
        ("long_record.csv", "message_type,campaign_id,touch_number\na,b,1,2\n"),
        ("bad_number.csv", "message_type,campaign_id,touch_number\na,b,first\n"),
        ("cut_off.json", '[{"touch_number": 1}, {"touch_'),
    ],
)
def test_rejects_malformed_files(spark, tmp_path, name, content):
    (tmp_path / name).write_text(content)
    with pytest.raises(SPARK_ERRORS):
        formats.read_file(spark, f"{tmp_path}/{name}", schemas.MESSAGE_TYPES).select(
            "touch_number"
        ).collect()


def test_rejects_unsupported_extension(spark):
    with pytest.raises(ValueError, match="should end in"):
        formats.read_file(spark, "listings.xml", schemas.LISTINGS)
