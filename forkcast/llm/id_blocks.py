"""Compact binary blocks of token ids (patched frame of reference).

Ids are cut into blocks of 256.  A block stores its minimum once and each id as
the difference to it, in a bit width that fits most of the differences; the high
bits of the few larger ones go to an exception list.  A payload is, little-endian:

====================  ==============================================
``FOR1``              magic
3 x uint32            number of ids, blocks and exceptions
uint32 per block      minimum
uint8 per block       bit width
uint32 per block      start of its packed words, the block index
uint32 per block      start of its exceptions, and their total at the end
uint8 per exception   place in the block
uint32 per exception  bits above the block's width
uint64 words          four interleaved lanes of 64 differences a block
====================  ==============================================
"""

from __future__ import annotations

import numpy as np

MAGIC = b"FOR1"
BLOCK = 256
LANES = 4
DEPTH = BLOCK // LANES  # differences in a lane; they fill exactly ``width`` 64-bit words


def pack(ids: np.ndarray, percentile: float = 0.9) -> bytes:
    """Payload of ``ids`` (unsigned 32-bit); the width of a block fits this share of its differences."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[: len(ids)] = ids
    padded[len(ids) :] = ids[-1] if len(ids) else 0
    values = padded.reshape(blocks, BLOCK)
    lowest = values.min(axis=1, initial=2**32 - 1)
    values = values - lowest[:, None]
    place = int(percentile * (BLOCK - 1))
    width = np.frexp(np.partition(values, place, axis=1)[:, place].astype(np.float64))[1].astype(np.uint64)
    high = values >> width[:, None]
    block, position = np.nonzero(high)
    values &= (np.uint64(1) << width[:, None]) - np.uint64(1)
    ends = np.cumsum(width.astype(np.int64) * LANES)
    starts = ends - width.astype(np.int64) * LANES
    words = np.zeros(ends[-1] if blocks else 0, np.uint64)
    for bits in np.unique(width).astype(int):
        if bits:
            same = np.flatnonzero(width == bits)
            lanes = values[same].reshape(-1, DEPTH, LANES)
            packed = np.zeros((len(same), bits, LANES), np.uint64)
            for i in range(DEPTH):
                word, shift = divmod(i * bits, 64)
                packed[:, word] |= lanes[:, i] << np.uint64(shift)
                if shift + bits > 64:
                    packed[:, word + 1] |= lanes[:, i] >> np.uint64(64 - shift)
            words[starts[same][:, None] + np.arange(bits * LANES)] = packed.reshape(len(same), -1)
    parts = (
        np.array([len(ids), blocks, len(block)], "<u4"),
        lowest.astype("<u4"),
        width.astype("u1"),
        starts.astype("<u4"),
        np.searchsorted(block, np.arange(blocks + 1)).astype("<u4"),
        position.astype("u1"),
        high[block, position].astype("<u4"),
        words.astype("<u8"),
    )
    return MAGIC + b"".join(x.tobytes() for x in parts)


def unpack(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a payload; only the blocks that hold them are decoded."""
    if payload[:4] != MAGIC:
        raise ValueError("not a token-id payload")
    total, blocks, exceptions = np.frombuffer(payload, "<u4", 3, 4).tolist()
    at = 16

    def column(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(payload, kind, count, at)
        at += found.nbytes
        return found

    lowest, width, starts = column("<u4", blocks), column("u1", blocks), column("<u4", blocks)
    patches, position, high = column("<u4", blocks + 1), column("u1", exceptions), column("<u4", exceptions)
    words = column("<u8", (len(payload) - at) // 8)
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    first, last = start // BLOCK, -(-stop // BLOCK)
    values = np.zeros((last - first, BLOCK), np.uint64)
    for bits in np.unique(width[first:last]).astype(int):
        if bits:
            same = np.flatnonzero(width[first:last] == bits)
            packed = words[starts[first + same][:, None] + np.arange(bits * LANES)].reshape(-1, bits, LANES)
            lanes = np.empty((len(same), DEPTH, LANES), np.uint64)
            for i in range(DEPTH):
                word, shift = divmod(i * bits, 64)
                lanes[:, i] = packed[:, word] >> np.uint64(shift)
                if shift + bits > 64:
                    lanes[:, i] |= packed[:, word + 1] << np.uint64(64 - shift)
            values[same] = (lanes & np.uint64((1 << bits) - 1)).reshape(-1, BLOCK)
    a, b = int(patches[first]), int(patches[last])
    block = np.repeat(np.arange(last - first), np.diff(patches[first : last + 1].astype(np.int64)))
    values[block, position[a:b]] |= high[a:b].astype(np.uint64) << width[first + block].astype(np.uint64)
    values += lowest[first:last, None]
    return values.reshape(-1)[start - first * BLOCK : stop - first * BLOCK].astype(np.uint32)
