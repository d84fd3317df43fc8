"""Byte-plane encoding of unsigned integers.

The k-th plane holds the k-th byte of every value. The high bytes of small numbers vary little, so compressing each
plane separately is more effective than compressing the interleaved bytes, and an unused plane takes almost no space.
"""

from collections.abc import Sequence

import numpy as np
import zstandard


def compress_byte_planes(values: np.ndarray, level: int = 3) -> list[bytes]:
    """Compress `values` into one zstandard frame per byte plane, least significant first."""
    little_endian = np.ascontiguousarray(values, values.dtype.newbyteorder("<"))
    planes = little_endian.view(np.uint8).reshape(len(values), values.itemsize).T
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    return [compressor.compress(plane.copy()) for plane in planes]


def expand_planes(frames: Sequence[bytes]) -> np.ndarray:
    """Decompress byte-plane frames into the original values. A corrupt frame fails checksum validation."""
    decompressor = zstandard.ZstdDecompressor()
    planes = [
        np.frombuffer(decompressor.decompress(frame), np.uint8) for frame in frames
    ]
    return np.stack(planes, axis=1).reshape(-1).view(f"<u{len(frames)}")
