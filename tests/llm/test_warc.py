"""Tests for WARC archives: lossless round trips and handling of deliberately corrupted files."""

import io
from random import Random

import pytest
import zstandard

from tests.helpers import assert_same_rows, list_part_files, rows_of, run_sql
from tests.llm.corpora import sort_rows, prose, with_conflicting_columns
from wordsway.execution import create_local_df
from wordsway.llm import queries, queries_sql, warc_format
from wordsway.llm.warc import read_warc, write_warc
from wordsway.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    FileBytes,
    format_record,
    read_archive,
    build_skippable_header,
    split_archive,
    start_archive,
)

SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-02T03:04:05Z",
}
RECORD = format_record(FIELDS, b"block")


def read_blocks_or_errors(archive: bytes) -> list:
    return [record.error or record.block for record in read_archive(archive, 10**6)]


def make_large_archive() -> bytes:
    """Build an archive with a dictionary and 200 records, one embedding a frame in incompressible bytes."""
    blocks = [prose(n).encode() for n in range(200)]
    blocks[100] = Random(0).randbytes(200_000) + zstandard.compress(RECORD)
    records = [format_record(FIELDS, block) for block in blocks]
    dictionary_frame, compressor = start_archive(records)
    assert (
        dictionary_frame
        and zstandard.compress(RECORD)[:4] in compressor.compress(records[100])[4:]
    )
    return dictionary_frame + b"".join(map(compressor.compress, records))


def test_report_matches_reference_sql(spark, small_data):
    expected = run_sql(small_data, queries_sql.WARC_ROUND_TRIP).to_pylist()
    assert_same_rows(rows_of(queries.warc_round_trip(spark, small_data)), expected)


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0😀"
    responses = [
        *[
            (3, "u", "é" * 50),
            (3, "u", "é" * 50),
            (6, "u", "x" * 99),
            (7, "u", "x" * 99),
        ],
        *[(8, None, None), (9, "", ""), (10, "a b\r\nWARC-Type: x", warc_like_html)],
        *[(None, "u", "anonymous"), (11, "u", prose(0, 200_000))],
    ]
    revisits = [(4, "v", "é" * 50), (4, "v", "é" * 50), (None, "w", "é" * 50)]
    write_warc(
        with_conflicting_columns(create_local_df(spark, revisits + responses, SCHEMA)),
        f"{tmp_path}/out",
    )
    field_names = ("warc-page-id", "warc-type", "warc-refers-to-page-id")
    records = read_warc(spark, f"{tmp_path}/out").collect()
    actual = [
        (*map(record.fields.get, field_names), bytes(record.payload))
        for record in records
    ]
    expected = [
        (page_id and str(page_id), "response", None, (html or "").encode())
        for page_id, _, html in responses
    ]
    expected += [
        (page_id and str(page_id), "revisit", "3", b"") for page_id, *_ in revisits
    ]
    assert sort_rows(actual) == sort_rows(expected)
    record_ids = {record.fields["warc-record-id"] for record in records}
    for revisit in (
        record for record in records if record.fields["warc-type"] == "revisit"
    ):
        assert revisit.fields["warc-refers-to"] in record_ids
        assert revisit.http_head.endswith("Content-Length: 100\r\n")


def test_each_file_is_a_standard_archive_with_a_dictionary(spark, tmp_path):
    pages = [(n, "u", f"<html>{prose(0)}<p>{prose(n)}</p></html>") for n in range(400)]
    pages_df = create_local_df(spark, pages, SCHEMA).coalesce(1)
    write_warc(pages_df, f"{tmp_path}/out", archive_bytes=60_000)
    files, num_records = list_part_files(tmp_path), 0
    for archive in (file.read_bytes() for file in files):
        size = int.from_bytes(archive[4:8], "little")
        assert archive.startswith(build_skippable_header(size, DICTIONARY_FRAME_MAGIC))
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        decompressed = decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        ).read()
        num_records += decompressed.count(b"WARC/1.1\r\n")
    assert len(files) > 1 and num_records == 400


def test_reader_accepts_uncompressed_dictionary_and_ignores_other_skippable_frames():
    records = [format_record(FIELDS, prose(n).encode()) for n in range(200)]
    dictionary = zstandard.train_dictionary(4_096, records)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = (build_skippable_header(2) + b"..").join(
        map(compressor.compress, records[:3])
    )
    dictionary_frame = (
        build_skippable_header(len(dictionary), DICTIONARY_FRAME_MAGIC)
        + dictionary.as_bytes()
    )
    assert read_blocks_or_errors(dictionary_frame + frames) == [
        prose(n).encode() for n in range(3)
    ]
    assert all("ictionary" in error for error in read_blocks_or_errors(frames))


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (RECORD.replace(b"WARC-Type:", b"WARC Type"), "not a field"),
        (RECORD.replace(b"WARC-Type", b"WARC-Kind"), "lacks warc-type"),
        (RECORD.replace(b"2024-01-02T", b"Tuesday "), "WARC-Date"),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (RECORD[:-2], "Content-Length"),
        (RECORD + RECORD, "Content-Length"),
        (RECORD.replace(b"block", b"black"), "Digest"),
        (format_record(FIELDS, bytes(2 * 10**6)), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_and_adjacent_records_are_read(damaged, message):
    before, error, after = read_blocks_or_errors(
        b"".join(map(zstandard.compress, [RECORD, damaged, RECORD]))
    )
    assert before == after == b"block" and message in error


def test_corrupt_frames_are_reported():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    assert read_blocks_or_errors(b"junk" + frame) == [
        "no Zstandard frame starts here",
        b"block",
    ]
    assert "checksum" in read_blocks_or_errors(frame[:-1] + bytes([frame[-1] ^ 1]))[0]
    for truncated_length in range(1, len(frame)):
        first, error = read_blocks_or_errors(frame + frame[:truncated_length])
        assert first == b"block" and isinstance(error, str)


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes((zstandard.compress(RECORD) * 2)[:-3])
    with pytest.raises(Exception, match="ends inside a frame"):
        read_warc(spark, str(tmp_path)).collect()
    intact, truncated = read_warc(spark, str(tmp_path), strict=False).collect()
    assert (intact.payload, intact.error, truncated.payload) == (
        b"block",
        None,
        None,
    ) and truncated.error


def test_range_reads_return_same_records_and_errors_as_full_read(monkeypatch):
    monkeypatch.setattr(warc_format, "_WINDOW_BYTES", 50)
    rng, intact = Random(0), make_large_archive()
    archives = [intact, intact[:-5], intact[3:], intact[:20] + bytes(50) + intact[70:]]
    for offset in rng.sample(range(60_000), 20):
        archives.append(
            intact[:offset] + rng.randbytes(9) + intact[offset + rng.randrange(900) :]
        )
    for archive in archives:
        file = FileBytes(io.BytesIO(archive))
        ranges = list(split_archive(file, 5_000))
        actual = [
            record for bounds in ranges for record in read_archive(file, 10**6, *bounds)
        ]
        assert len(ranges) > 1 and actual == list(read_archive(archive, 10**6))


def test_large_archives_are_split_across_tasks(spark, tmp_path):
    (tmp_path / "large 100%.warc.zst").write_bytes(make_large_archive())
    (tmp_path / "small.warc.zst").write_bytes(zstandard.compress(RECORD))
    split_df = read_warc(spark, str(tmp_path), split_bytes=5_000)
    rows = split_df.selectExpr(
        "struct(*) AS record", "spark_partition_id() AS task"
    ).collect()
    records = sorted(row.record for row in rows)
    assert records == sorted(read_warc(spark, str(tmp_path)).collect())
    assert len(records) == 201 and len({row.task for row in rows}) > 4


def test_reads_archive_larger_than_two_gigabytes(spark, tmp_path):
    frame = zstandard.compress(RECORD)
    gap_bytes = 3 * 1024**3
    with open(tmp_path / "sparse.warc.zst", "wb") as file:
        file.write(frame + build_skippable_header(gap_bytes))
        last_offset = file.seek(gap_bytes, io.SEEK_CUR)
        file.write(frame)
    records = read_warc(spark, str(tmp_path)).select("offset", "payload").collect()
    assert sorted(records) == [(0, b"block"), (last_offset, b"block")]


def test_empty_table(spark, tmp_path):
    write_warc(create_local_df(spark, [], SCHEMA), f"{tmp_path}/out")
    assert read_warc(spark, f"{tmp_path}/out").count() == 0
