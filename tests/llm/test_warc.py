"""Tests for WARC round trips, the file format and corrupt record handling."""

import gzip
import hashlib
import tracemalloc

import pytest

from ladderbook.llm import queries, warc
from tests.llm.corpora import make_sentence, run_sql, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted

COLUMNS = "page_id long, url string, html string"
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
LARGE_PAYLOAD = "é" + make_sentence(1, 9000)

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (5, "http://a.example/", LARGE_PAYLOAD),
    (3, None, LARGE_PAYLOAD),
    (3, None, LARGE_PAYLOAD),
    (None, "http://b.example/", LARGE_PAYLOAD),
    (
        7,
        "http://c.example/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    *((n, "http://d.example/ü", "é" * 50) for n in (10, 11)),
    *((n, "http://e.example/", "x" * 99) for n in (12, 13, 13)),
    (14, "http://f.example/", None),
    (None, None, ""),
]


def archive_pages(spark, rows, output_dir, **options):
    pages = with_conflicting_columns(table(spark, rows, COLUMNS))
    return warc.write_archives(
        warc.page_chunks(pages, chunk_bytes=4001), str(output_dir), **options
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "with space"
    assert collect_sorted(
        archive_pages(spark, PAGES, path, file_bytes=900), "sum(records)"
    ) == [(len(PAGES),)]
    return path


def test_edge_case_round_trip_matches_reference_sql(spark, folder):
    expected = run_sql(
        queries.read_reference_sql("archived_pages"), pages=table(spark, PAGES, COLUMNS)
    )
    index = warc.index_records(warc.read_chunks(spark, str(folder)))
    assert_same_rows(index.select(*RESULT_COLUMNS), expected)
    assert index.select("record_id").distinct().count() == len(PAGES)
    assert len(list(folder.glob("*.warc.gz"))) > 2


def test_chunks_reassemble_payload_and_include_running_digest(spark, folder):
    chunks = warc.read_chunks(spark, str(folder), chunk_bytes=7000)
    multi_chunk_ids = chunks.filter("chunk_number = 1").select("record_id")
    payload = b""
    for chunk in (
        chunks.join(multi_chunk_ids, "record_id").orderBy("chunk_number").collect()
    ):
        payload += chunk.data
        assert len(chunk.data) <= 7000 and chunk.bytes_so_far == len(payload)
        assert chunk.digest_so_far == hashlib.sha256(payload).hexdigest()
        assert chunk.is_last == (payload == LARGE_PAYLOAD.encode())
    assert payload == LARGE_PAYLOAD.encode()


def test_archives_can_be_rewritten_from_their_chunks(spark, folder, tmp_path):
    def read_records(path):
        content = b"".join(
            gzip.decompress(file.read_bytes()) for file in path.glob("*.warc.gz")
        )
        return sorted(content.split(b"WARC/1.1\r\nWARC-Type: "))

    chunks = warc.read_chunks(spark, str(folder), chunk_bytes=1000)
    warc.write_archives(chunks, str(tmp_path / "copy"))
    assert read_records(tmp_path / "copy") == read_records(folder)
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, str(tmp_path / "copy"))
    with pytest.raises(Exception, match="lacks chunk 2"):
        warc.write_archives(chunks.filter("chunk_number != 2"), str(tmp_path / "gap"))


def test_large_payload_streams_with_bounded_memory(tmp_path):
    block, num_chunks = bytes(1 << 20), 64
    headers = {
        "warc-type": "resource",
        "warc-record-id": "<a>",
        "content-length": str(num_chunks << 20),
    }
    row = {"record_id": "<a>", "headers": headers, "http_head": None, "data": block}
    tracemalloc.start()
    rows = (row | {"chunk_number": chunk_number} for chunk_number in range(num_chunks))
    ((path, _),) = warc._write_files(rows, f"file:{tmp_path}", "huge", 1 << 30)
    bytes_read = sum(len(chunk["data"]) for chunk in warc._read_file(path, len(block)))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == num_chunks << 20 and peak_memory < 8 << 20


# Synthetic records, deliberately corrupted.
@pytest.mark.parametrize(
    "tail, problem",
    [
        (b"Content-Length: 9\r\n\r\nabc", "cut short"),
        (b"Content-Length: 2\r\n\r\nabc\r\n\r\n", "declared length"),
        (
            b"WARC-Payload-Digest: sha256:%064d\r\nContent-Length: 1\r\n\r\na\r\n\r\n"
            % 0,
            "its digest",
        ),
    ],
)
def test_read_raises_on_corrupt_record(spark, tmp_path, tail, problem):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\n"
    (tmp_path / "broken.warc").write_bytes(header + tail)
    with pytest.raises(Exception, match=problem):
        warc.read_chunks(spark, str(tmp_path)).collect()


def test_sample_matches_reference_sql_and_empty_input_yields_no_records(
    spark, sample_dir, tmp_path
):
    pages = queries.read_table(spark, sample_dir, "pages")
    expected = run_sql(queries.read_reference_sql("archived_pages"), pages=pages)
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)
    assert archive_pages(spark, [], tmp_path / "empty").isEmpty()
    assert warc.index_records(
        warc.read_chunks(spark, str(tmp_path / "empty"))
    ).isEmpty()
