import shutil
import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard

from stayline.llm.seekable import CorruptFileError, FrameReader
from stayline.llm.token_files import (
    read_token_files,
    read_token_index,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    create_documents_df,
    with_doc_ids,
    reference_token_ids,
    random_text,
    tokenizer_path,
)
from tests.support import collect_rows

DOCS = with_doc_ids(
    [*EDGE_CASE_TEXTS, *(random_text(seed, 80) for seed in range(200))], first=-5
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space"
    write_token_files(
        create_documents_df(spark, DOCS),
        str(path),
        tokenizer_path(),
        1,
        shard_bytes=4000,
    )
    return path


def read_stored_tokens(spark, corpus_dir, doc_ids_df=None):
    rows = sorted(
        collect_rows(read_token_files(spark, str(corpus_dir), doc_ids_df)),
        key=lambda row: row["start"],
    )
    assert all(4 * row["n_tokens"] == len(row["token_ids"]) for row in rows)
    return [
        (row["doc_id"], row["start"], unpack_token_ids(row["token_ids"]))
        for row in rows
    ]


def expected_token_rows(docs, eos_id=1):
    token_ids = [reference_token_ids(text, eos_id) for _, text in docs]
    return list(
        zip(
            (doc_id for doc_id, _ in docs),
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )


def test_tokens_round_trip_in_doc_id_order(spark, folder):
    assert len(list((folder / "shards").iterdir())) > 16
    assert read_stored_tokens(spark, folder) == expected_token_rows(DOCS)


def test_shards_decode_with_standard_zstd_and_seek_table_matches_spec(spark, folder):
    manifest = collect_rows(
        spark.read.parquet(str(folder / "manifest")).orderBy("start")
    )
    token_bytes = b""
    for shard in manifest:
        content = (folder / "shards" / shard["file"]).read_bytes()
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )
        n_frames, flags, magic = struct.unpack("<IBI", content[-9:])
        assert (n_frames, flags, magic) == (shard["n_docs"] + 1, 0x80, 0x8F92EAB1)
        seek_table = struct.unpack_from(
            "<5I", content, len(content) - 17 - 12 * n_frames
        )
        assert seek_table[:2] == (0x184D2A5E, 12 * n_frames + 9)
        assert (
            seek_table[4]
            == xxhash.xxh64_intdigest(decompressed[: seek_table[3]]) % 2**32
        )
        token_bytes += decompressed
    assert np.frombuffer(token_bytes, "<u2").tolist() == [
        token_id
        for *_, token_ids in expected_token_rows(DOCS)
        for token_id in token_ids
    ]


def test_reads_only_requested_frames_and_detects_corruption(spark, folder, tmp_path):
    corrupt_dir = shutil.copytree(folder, tmp_path / "copy")
    index_row = read_token_index(spark, str(corrupt_dir)).where("doc_id = 50").first()
    # Corrupt one frame and add an orphaned file to simulate partial output from a failed task.
    content = bytearray((corrupt_dir / "shards" / index_row.file).read_bytes())
    frame_offsets = FrameReader(pa.BufferReader(content), "shard").positions
    content[frame_offsets[index_row.frame_no + 1] - 20] ^= 1
    (corrupt_dir / "shards" / index_row.file).write_bytes(content)
    (corrupt_dir / "shards" / "abandoned.zst").write_bytes(content[:100])

    doc_ids_df = create_documents_df(
        spark, [(49, ""), (51, ""), (51, ""), (-5, ""), (10**6, ""), (None, "")]
    )
    assert read_stored_tokens(spark, corrupt_dir, doc_ids_df) == [
        row for row in expected_token_rows(DOCS) if row[0] in (-5, 49, 51)
    ]
    with pytest.raises(Exception, match="CorruptFileError"):
        read_stored_tokens(spark, corrupt_dir)


@pytest.mark.parametrize("cut", [slice(0, 0), slice(0, -1), slice(1, None)])
def test_rejects_truncated_shard(folder, cut):
    content = next((folder / "shards").iterdir()).read_bytes()
    with pytest.raises(CorruptFileError):
        FrameReader(pa.BufferReader(content[cut]), "shard")


def test_handles_duplicate_ids_null_ids_and_eos_id_above_uint16(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(2, "b"), (2, "b"), (2, "a"), (None, "nameless"), (1, None)]
    )
    write_token_files(docs_df, str(tmp_path), tokenizer_path(), 70_000)
    assert read_stored_tokens(spark, tmp_path) == expected_token_rows(
        [(None, "nameless"), (1, None), (2, "b")], 70_000
    )


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path), tokenizer_path(), 1
    )
    assert read_stored_tokens(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, DOCS), str(tmp_path), tokenizer_path(), 1
        )
