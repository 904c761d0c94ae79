"""A compact file format for streams of unsigned integers.

A stream is cut into blocks of ``BLOCK`` values. Each block is transposed: all
lowest bytes come first, then all second bytes, and so on (or bit by bit with
``unit="bit"``). Each plane is compressed by itself with zstandard, so the high
planes of small ids shrink to almost nothing. The file ends with an index of all
blocks, its length and a mark; a reader needs only the blocks it wants.

    planes of block 0 | planes of block 1 | ... | index (JSON) | index length (8 bytes) | mark (8 bytes)
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import zstandard

BLOCK = 1 << 16
MARK = b"PLANES01"


def to_planes(values: np.ndarray, unit: str = "byte") -> list[bytes]:
    """The byte or bit planes of little-endian unsigned ``values``, lowest first."""
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    if unit == "byte":
        return [plane.tobytes() for plane in rows.T]
    return [np.packbits(plane).tobytes() for plane in np.unpackbits(rows, axis=1, bitorder="little").T]


def from_planes(planes: list[bytes], count: int, dtype: str, unit: str = "byte") -> np.ndarray:
    """The ``count`` values whose planes these are."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    if unit == "bit":
        bits = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=count) for p in planes], axis=1)
        rows = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(rows).view(dtype).ravel()


class PlaneWriter:
    """Appends values to named streams of one file and closes it with the index."""

    def __init__(self, file: BinaryIO, streams: dict[str, str], unit: str = "byte", level: int = 3) -> None:
        self.file, self.unit, self.at = file, unit, 0
        self.index = {name: {"dtype": dtype, "blocks": []} for name, dtype in streams.items()}
        self.waiting = {name: [np.zeros(0, dtype)] for name, dtype in streams.items()}
        self.compress = zstandard.ZstdCompressor(level=level).compress

    def append(self, name: str, values: np.ndarray) -> None:
        self.waiting[name].append(values)
        if sum(map(len, self.waiting[name])) >= 16 * BLOCK:
            self._flush(name, BLOCK)

    def _flush(self, name: str, least: int) -> None:
        values = np.concatenate(self.waiting[name])
        while len(values) >= least and len(values):
            planes = [self.compress(p) for p in to_planes(values[:BLOCK], self.unit)]
            self.index[name]["blocks"].append([self.at, min(BLOCK, len(values)), [len(p) for p in planes]])
            self.at += self.file.write(b"".join(planes))
            values = values[BLOCK:]
        self.waiting[name] = [values]

    def close(self) -> None:
        for name in self.index:
            self._flush(name, 1)
        index = json.dumps({"unit": self.unit, "streams": self.index}).encode()
        self.file.write(index + len(index).to_bytes(8, "little") + MARK)


class PlaneReader:
    """Reads the streams of a file from a seekable ``file``."""

    def __init__(self, file: BinaryIO) -> None:
        self.file = file
        end = file.seek(0, 2)
        file.seek(end - 16)
        size, mark = int.from_bytes(file.read(8), "little"), file.read(8)
        if mark != MARK:
            raise ValueError("not a plane file, or cut short")
        file.seek(end - 16 - size)
        found = json.loads(file.read(size))
        self.unit, self.index = found["unit"], found["streams"]
        self.decompress = zstandard.ZstdDecompressor().decompress

    def blocks(self, name: str) -> Iterator[np.ndarray]:
        for at, count, sizes in self.index[name]["blocks"]:
            self.file.seek(at)
            whole, cuts = self.file.read(sum(sizes)), np.concatenate([[0], np.cumsum(sizes)])
            planes = [self.decompress(whole[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield from_planes(planes, count, self.index[name]["dtype"], self.unit)

    def read(self, name: str) -> np.ndarray:
        return np.concatenate([np.zeros(0, self.index[name]["dtype"]), *self.blocks(name)])
