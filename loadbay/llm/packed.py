"""Serialise numeric arrays to compressed bytes for files and shuffle rows."""

import struct

import numpy as np
import zstandard

_HEADER_STRUCT = struct.Struct("<3sBQ")


def pack(*arrays: np.ndarray) -> bytes:
    """Serialise arrays as compressed byte planes, so that small values take little space.

    High-order planes that are all zero are omitted.
    """
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    parts = []
    for array in map(np.ascontiguousarray, arrays):
        max_value = int(array.view(f"<u{array.itemsize}").max(initial=1))
        width = (max_value.bit_length() + 7) // 8
        planes = array.view(np.uint8).reshape(len(array), array.itemsize).T[:width]
        frame = compressor.compress(np.ascontiguousarray(planes).reshape(-1))
        parts += [
            _HEADER_STRUCT.pack(array.dtype.str.encode(), width, len(frame)),
            frame,
        ]
    return b"".join(parts)


def unpack(content: bytes) -> list[np.ndarray]:
    """Deserialise the arrays written by ``pack``. Corrupt input raises an error."""
    decompressor = zstandard.ZstdDecompressor()
    arrays, offset = [], 0
    while offset < len(content):
        dtype_code, width, frame_size = _HEADER_STRUCT.unpack_from(content, offset)
        offset += _HEADER_STRUCT.size + frame_size
        planes = np.frombuffer(
            decompressor.decompress(content[offset - frame_size : offset]), "u1"
        )
        array = np.zeros(len(planes) // width, dtype_code.decode())
        for byte_idx, plane in enumerate(planes.reshape(width, len(array))):
            array.view(np.uint8)[byte_idx :: array.itemsize] = plane
        arrays.append(array)
    return arrays
