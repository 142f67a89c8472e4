"""A memory-mappable file format for named 1-D arrays.

Layout: an 8-byte magic number, the header length as a little-endian 64-bit integer, the JSON header
(`[[name, NumPy dtype, length], ...]`), and then the arrays. Each section is padded to a multiple of 8 bytes.
Trailing bytes after the last array are ignored.
"""

import json

import numpy as np

_ALIGNMENT = 8


def pack_arrays(magic: bytes, arrays: dict[str, np.ndarray]) -> bytes:
    header = json.dumps(
        [[name, array.dtype.str, len(array)] for name, array in arrays.items()]
    ).encode()
    sections = [
        magic,
        len(header).to_bytes(8, "little"),
        header,
        *(array.tobytes() for array in arrays.values()),
    ]
    return b"".join(
        chunk
        for section in sections
        for chunk in (section, bytes(-len(section) % _ALIGNMENT))
    )


def unpack_arrays(magic: bytes, buffer) -> dict[str, np.ndarray]:
    """Return zero-copy views of the arrays in any buffer. Only the header is read."""
    data = np.frombuffer(buffer, np.uint8)
    if data[:8].tobytes() != magic:
        raise ValueError(f"not a {magic.decode()} file")
    end = 16 + int.from_bytes(data[8:16].tobytes(), "little")
    arrays = {}
    for name, dtype, length in json.loads(data[16:end].tobytes()):
        start = end + -end % _ALIGNMENT
        arrays[name] = np.frombuffer(data, dtype, length, start)
        end = start + arrays[name].nbytes
    return arrays
