"""Tests for token record round trips, shuffled reads and corruption detection."""

import struct
import zlib
from itertools import accumulate

import pytest

from emberline.llm import queries
from emberline.llm.token_records import (
    frame_record,
    read_index,
    read_records,
    unframe_record,
    write_records,
)
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.brute_force import token_bytes


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "token records"


def test_digests_match_documents_in_order(spark, corpus_dir, corpus_rows):
    encoded_docs = [token_bytes(row["text"]) for row in corpus_rows]
    offsets = accumulate((len(encoded) // 4 for encoded in encoded_docs), initial=0)
    assert_same_rows(
        queries.token_record_digests(spark, corpus_dir).collect(),
        [
            (row["doc_id"], offset, len(encoded) // 4, zlib.crc32(encoded))
            for row, offset, encoded in zip(corpus_rows, offsets, encoded_docs)
        ],
    )


def test_edge_case_rows_round_trip_across_multiple_shards(spark, odd_docs, folder):
    write_records(
        odd_docs, queries.load_word_vocabulary(), str(folder), shard_bytes=120_000
    )
    # Simulate a partial file left by a failed task.
    (folder / "records" / "00000000-unfinished.bin").write_bytes(b"half a record")
    records = sorted(
        read_records(spark, str(folder)).collect(), key=lambda record: record.start
    )

    expected = [
        (row["doc_id"], token_bytes(row["text"])) for row in corpus.EDGE_CASE_ROWS
    ]
    assert_same_rows([(record.doc_id, record.ids) for record in records], expected)
    doc_ids = [record.doc_id for record in records]
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])
    end_offsets = list(accumulate(len(record.ids) // 4 for record in records))
    assert [record.start for record in records] == [0, *end_offsets[:-1]]
    assert read_index(spark, str(folder)).select("file").distinct().count() > 2

    shuffled = read_records(spark, str(folder), shuffle_seed=1).collect()
    assert (
        shuffled != records
        and sorted(shuffled, key=lambda record: record.start) == records
    )
    assert shuffled == read_records(spark, str(folder), shuffle_seed=1).collect()


def test_binary_layout_with_32_bit_token_ids(spark, folder):
    vocabulary = queries.load_word_vocabulary()._replace(end_id=70_000)
    write_records(
        corpus.make_df(spark, [corpus.make_document(7, "")]), vocabulary, str(folder)
    )
    (shard_path,) = (folder / "records").glob("*.bin")
    data = shard_path.read_bytes()
    length, _, *payload, masked_crc = struct.unpack("<QIq?BII", data)
    assert (length, payload) == (14, [7, True, 4, 70_000])
    rotated_crc = (masked_crc - 0xA282EAD8) % 2**32
    assert (rotated_crc << 15 | rotated_crc >> 17) % 2**32 == zlib.crc32(data[12:-4])

    # Deliberately corrupt one payload byte.
    shard_path.write_bytes(data[:22] + b"?" + data[23:])
    with pytest.raises(Exception, match="damaged"):
        read_records(spark, str(folder)).collect()


def test_detects_bit_flips_and_truncation():
    record = frame_record(b"payload")
    assert unframe_record(record) == b"payload"
    for offset in range(len(record)):
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(ValueError):
                unframe_record(corrupted)


def test_writes_empty_table_and_refuses_to_overwrite(spark, no_docs, folder):
    write_records(no_docs, queries.load_word_vocabulary(), str(folder))
    assert read_records(spark, str(folder)).isEmpty()
    with pytest.raises(FileExistsError):
        write_records(no_docs, queries.load_word_vocabulary(), str(folder))
