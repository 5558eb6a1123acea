"""Binary format for token record files: length-delimited records with masked checksums.

All integers are unsigned and little-endian. A file is a sequence of records::

    8 bytes   payload length
    4 bytes   masked CRC-32 of the length field
    payload   one byte for the token id width (2 or 4), followed by the token ids
    4 bytes   masked CRC-32 of the payload

Checksums are masked (rotated, then offset by a constant) because the CRC of data that ends in its own
CRC carries no information. A record can be read from its offset alone, and a file can be scanned
without an index.
"""

import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_MASK_DELTA = 0xA282EAD8


def encode_record(token_ids: np.ndarray) -> bytes:
    """Serialize an array of little-endian token ids as a record."""
    payload = bytes([token_ids.itemsize]) + token_ids.tobytes()
    length_field = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        (
            length_field,
            _masked_checksum(length_field),
            payload,
            _masked_checksum(payload),
        )
    )


def decode_record(record: bytes) -> np.ndarray:
    """Deserialize a record into token ids. Raise ValueError if it is truncated or corrupt."""
    payload = memoryview(record)[_HEADER_BYTES:-_CHECKSUM_BYTES]
    if (
        len(payload) != _payload_length(record)
        or _masked_checksum(payload) != record[-_CHECKSUM_BYTES:]
    ):
        raise ValueError("the payload of a record is damaged")
    return np.frombuffer(payload[1:], f"<u{payload[0]}")


def iter_records(file: BinaryIO) -> Iterator[np.ndarray]:
    """Yield the token ids of each record in an open file, in order."""
    while header := file.read(_HEADER_BYTES):
        yield decode_record(
            header + file.read(_payload_length(header) + _CHECKSUM_BYTES)
        )


def _payload_length(record: bytes) -> int:
    length_field = record[:_LENGTH_BYTES]
    if _masked_checksum(length_field) != record[_LENGTH_BYTES:_HEADER_BYTES]:
        raise ValueError("the length of a record is damaged")
    return int.from_bytes(length_field, "little")


def _masked_checksum(data: bytes | memoryview) -> bytes:
    checksum = zlib.crc32(data)
    return (((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )
