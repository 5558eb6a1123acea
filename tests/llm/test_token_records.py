import io
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, text
from tillstream.llm import token_records
from tillstream.llm.record_format import encode_record, iter_records, decode_record
from tillstream.llm.token_records import write_token_records
from tillstream.llm.tokenizing import Encoder


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_record_byte_layout():
    def masked_crc(data: bytes) -> bytes:
        bits = f"{zlib.crc32(data):032b}"
        return ((int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32).to_bytes(
            4, "little"
        )

    length = b"\5\0\0\0\0\0\0\0"
    payload = b"\2\1\1\2\0"
    assert encode_record(np.array([257, 2], "<u2")) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)


def test_detects_every_bit_flip_and_truncation():
    record = encode_record(np.array([70_000, 1, 2], "<u4"))
    assert decode_record(record).tolist() == [70_000, 1, 2]
    for offset in range(len(record)):
        for bit in range(8):
            with pytest.raises(ValueError):
                decode_record(
                    record[:offset]
                    + bytes([record[offset] ^ 1 << bit])
                    + record[offset + 1 :]
                )
        with pytest.raises(ValueError):
            list(iter_records(io.BytesIO(record[: max(offset, 1)])))


@pytest.mark.parametrize(
    "name, by_word, end_id",
    [("word_bpe_49k.json", True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_files_contain_token_ids_in_order(spark, tmp_path, name, by_word, end_id):
    rng = random.Random(1)
    fragments = [
        *"aeΣİß'1!.=\u0338語🙂\0\u0301\u00a0\u2028\x1c\x85 \t\n\x0b",
        "'s",
        "\1",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        " \n",
        text(1, 150_000),
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    rows = list(enumerate(texts, start=-5))
    docs = make_documents_df(spark, rng.sample(rows, len(rows)))
    records = write_token_records(
        docs,
        str(tmp_path / "a b"),
        get_tokenizer_path(name),
        end_id,
        by_word,
        file_bytes=4000,
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        tokenizer.encode(content or "", add_special_tokens=False).ids + [end_id]
        for content in texts
    ]
    start_offsets = accumulate(map(len, expected), initial=0)
    assert list(map(tuple, records.read().collect())) == list(
        zip(dict(rows), start_offsets, expected)
    )
    files = sorted((tmp_path / "a b" / "records").iterdir())
    assert len(files) > 3
    assert [
        ids.tolist()
        for file in files
        for ids in iter_records(io.BytesIO(file.read_bytes()))
    ] == expected


def test_shuffled_reads_orphan_files_and_corruption(spark, tmp_path):
    rows = [
        (None, "last"),
        (0, "twice"),
        (0, "twice"),
        *((doc_id, text(doc_id, 5)) for doc_id in range(1, 40)),
    ]
    records = write_token_records(
        make_documents_df(spark, rows), str(tmp_path), get_tokenizer_path(), 2
    )
    [file] = (tmp_path / "records").iterdir()
    file.with_name("00000000-000000-lost-attempt.records").write_bytes(
        file.read_bytes()[:50]
    )

    ordered = records.read().collect()
    shuffled = records.read(shuffle_seed=1).collect()
    assert [row.doc_id for row in ordered] == [0, *range(40), None]
    assert (
        shuffled != ordered and sorted(shuffled, key=lambda row: row.start) == ordered
    )
    assert (
        records.read(shuffle_seed=1).collect()
        == shuffled
        != records.read(shuffle_seed=2).collect()
    )

    with pytest.raises(FileExistsError):
        write_token_records(
            make_documents_df(spark, rows), str(tmp_path), get_tokenizer_path(), 2
        )
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        records.read().collect()


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(
            Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8"),
            2,
            by_word=True,
        )


@pytest.mark.parametrize(
    "hadoop, arrow", [("s3a", "s3"), ("s3n", "s3"), ("hdfs", "hdfs"), ("gs", "gs")]
)
def test_records_uri_uses_arrow_compatible_scheme(monkeypatch, hadoop, arrow):
    monkeypatch.setattr(token_records, "full_uri", lambda spark, path: path)
    assert (
        token_records._records_uri(None, f"{hadoop}://example/s3a:")
        == f"{arrow}://example/s3a:/records"
    )
