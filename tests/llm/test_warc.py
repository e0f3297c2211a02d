"""Archives: an exact round trip, and damage that must be noticed."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from orderlake.llm.storage import shared_folder
from orderlake.llm.warc import DamagedArchive, read_archives, read_records, write_archives

PAGES = [(7, "http://a", "<p>é\r\n\r\nx</p>"), (3, "u\r\nv", "<p>é\r\n\r\nx</p>"), (4, None, None), (5, "http://b", ""), (6, "c", "y" * 300_000), (9, "d", "\x00\n"), (None, "e", "no id")]


@pytest.mark.parametrize("least_bytes", [0, 1])
def test_round_trip(spark, least_bytes):
    folder = shared_folder(spark, "archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), folder, least_bytes=least_bytes)
    found = {r.id: r for r in read_archives(spark, folder).collect()}
    bodies = {i: (html or "").encode() for i, _, html in PAGES if i}
    assert found.keys() == bodies.keys()
    for i, body in bodies.items():
        first = min(k for k, other in bodies.items() if other == body)
        refers_to = first if first != i and len(body) >= least_bytes else None
        assert (found[i].refers_to, found[i].kind) == (refers_to, "revisit" if refers_to else "response")
        assert found[i].payload == (None if refers_to else body)
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(body), b32encode(sha1(body).digest()).decode())


def test_repeated_rows_give_a_record_each(spark):
    folder = shared_folder(spark, "archives")
    rows = [(1, "u", "a"), (1, "u", "a"), (2, "u", "a"), (2, "u", "a"), (2, "u", "b"), (0, "u", "b")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = sorted((r.id, r.refers_to if r.refers_to is not None else -1) for r in read_archives(spark, folder).collect())
    assert found == [(0, -1), (1, -1), (1, -1), (2, 0), (2, 1), (2, 1)]


def test_files_are_plain_gzip_and_damage_is_noticed(spark):
    folder = shared_folder(spark, "archives")
    write_archives(spark.createDataFrame(PAGES[:1], "page_id long, url string, html string").coalesce(1), folder)
    archive = bytes(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).first().content)
    record = gzip.decompress(archive)
    assert record.startswith(b"WARC/1.1\r\n") and [r.kind for r in read_records(archive)] == ["response"]
    # Damage made up for the test: another letter, a cut record, a cut file.
    for broken in (gzip.compress(record.replace(b"<p>", b"<q>")), gzip.compress(record[:-9]), archive[:100]):
        with pytest.raises(DamagedArchive):
            list(read_records(broken))


def test_no_pages(spark):
    folder = shared_folder(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0
