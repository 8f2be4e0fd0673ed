"""Web archives: what is written is read back, as a whole, by frame and by any Zstandard decoder."""

import base64
import collections
import glob
import hashlib
import os

import pytest
import zstandard

from tripmart.llm.web_archives import ArchiveReader, archived_pages, read_archives, write_archives

# Pages made up for this test, with equal, empty, null and long content, odd addresses and a repeated id.
PAGES = [
    (1, "http://a.example/x y\r\nHost: z", "<p>same</p>", "x"), (2, "http://b.example/", "<p>same</p>", "x"), (3, None, None, None),
    (4, "", "", "x"), (5, "http://c.example/é", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n", "x"), (6, "u", "é" * 300_000, "x"),
    (7, "u", "<p>same</p>", "x"), (7, "u", "<p>same</p>", "x"), (None, "u", "no id", "x"), (8, "u", "tail\r\n\r\n", "x"),
]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string, refers_to string").repartition(3)


def test_round_trip_by_record_and_by_frame(pages, scratch):
    index = write_archives(pages, scratch, frame_bytes=100)
    found = read_archives(index).collect()
    assert collections.Counter(row.page_id for row in found) == collections.Counter(row[0] for row in PAGES)
    texts = {row[0]: (row[2] or "").encode() for row in PAGES}
    for row in found:
        text = texts[row.page_id]
        same = [i for i, other in texts.items() if other == text and i is not None]
        assert row.payload_bytes == len(text)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(text).digest()).decode()
        last = max(same, default=None)
        assert (row.record_type, row.refers_to) == (("response", None) if row.page_id == last else ("revisit", last))
        assert (row.payload and bytes(row.payload)) == (text if row.record_type == "response" else row.payload)
    for place in index.collect():
        assert ArchiveReader(place.archive).record(place.frame, place.offset)["page_id"] == place.page_id
    # Any decoder reads an archive from its start, skipping the seek table.
    for path in glob.glob(f"{scratch}/*.warc.zst"):
        with open(path, "rb") as file, zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True) as whole:
            assert whole.read().startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_short_pages_stay_responses_and_archives_roll_over(pages, scratch):
    index = write_archives(pages, scratch, smallest=12, frame_bytes=1, archive_bytes=1)
    assert {row.record_type for row in read_archives(index, payloads=False).collect()} == {"response"}
    assert index.select("archive").distinct().count() == len(PAGES)


def test_damage_is_noticed(spark, scratch):
    index = write_archives(spark.createDataFrame([(1, "u", "abc" * 50)], "page_id long, url string, html string"), scratch)
    path = index.first().archive
    with open(path, "r+b") as file:
        file.seek(60)
        byte = file.read(1)
        file.seek(60)
        file.write(bytes([byte[0] ^ 1]))
    with pytest.raises(Exception):
        ArchiveReader(path).record(0, 0)


def test_given_pages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pages = {row.page_id: (row.html or "").encode() for row in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {}
    for page_id, text in sorted(pages.items()):
        last[text] = page_id
    expected = {
        (i, len(text), base64.b32encode(hashlib.sha1(text).digest()).decode(), "response" if last[text] == i else "revisit", None if last[text] == i else last[text])
        for i, text in pages.items()
    }
    assert {tuple(row) for row in archived_pages(spark, folder).collect()} == expected


def test_no_pages(spark, scratch):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)).count() == 0
