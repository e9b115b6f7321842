"""Simple-8b: runs of unsigned integers packed into 64-bit words.

The top four bits of a word select how many values share the other 60 bits; the widest
selector that fits is used at each point. A value of 60 bits or more is an escape: its
word only marks the place and the value itself is stored apart. Runs are cut into blocks
of BLOCK values that start at a word of their own, so any block can be decoded alone and
all blocks are encoded and decoded in step."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 4096
#: Values in a word by selector; the last selector marks an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 14


@dataclass
class Packed:
    """``words`` hold ``size`` values; block i begins at word ``offsets[i]``."""

    words: np.ndarray
    offsets: np.ndarray
    escapes: np.ndarray
    size: int


def _bits(values: np.ndarray) -> np.ndarray:
    """The number of bits that each value needs, 1 at least."""
    # A float's exponent tells it, but above 2 ** 53 rounding may lead to the next power.
    high = values >> np.uint64(32)
    large = high > 0
    bits = np.frexp(np.where(large, high, values).astype(np.float64))[1].astype(np.uint8)
    bits[large] += 32
    return np.maximum(bits, 1)


def encode(values: np.ndarray) -> Packed:
    """Pack values of any unsigned type."""
    values = values.astype(np.uint64)
    n = len(values)
    blocks = -(-n // BLOCK)
    padded = np.zeros((blocks, BLOCK + COUNTS[0]), np.uint8)
    bits = np.zeros(blocks * BLOCK, np.uint8)
    bits[:n] = _bits(values)
    padded[:, :BLOCK] = bits.reshape(blocks, BLOCK)
    # The widest selector for a word that begins at each position: the last one to be
    # written here whose values all fit. Positions past the end need no bits.
    best = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    widest, reach = padded, 1
    for selector in range(13, -1, -1):
        count = int(COUNTS[selector])
        while reach < count:
            step = min(reach, count - reach)
            widest = np.maximum(widest[:, :-step], widest[:, step:])
            reach += step
        best[widest[:, :BLOCK] <= WIDTHS[selector]] = selector
    at = np.zeros(blocks, np.int64)
    size = np.minimum(BLOCK, n - np.arange(blocks) * BLOCK)
    base = np.arange(blocks) * BLOCK
    live = np.arange(blocks)
    chosen: list[np.ndarray] = []
    while len(live):
        chosen.append(base[live] + at[live])
        at[live] += COUNTS[best[live, at[live]]]
        live = live[at[live] < size[live]]
    starts = np.sort(np.concatenate(chosen)) if chosen else np.zeros(0, np.int64)
    selectors = best.reshape(-1)[starts].astype(np.int64)
    words = selectors.astype(np.uint64) << np.uint64(60)
    limit = np.minimum(starts + COUNTS[selectors], np.minimum((starts // BLOCK + 1) * BLOCK, n))
    for selector in range(ESCAPE):
        mine = np.flatnonzero(selectors == selector)
        for i in range(COUNTS[selector] if len(mine) else 0):
            mine = mine[starts[mine] + i < limit[mine]]
            words[mine] |= values[starts[mine] + i] << np.uint64(i * WIDTHS[selector])
    return Packed(words, np.searchsorted(starts, base), values[starts[selectors == ESCAPE]], n)


def decode(packed: Packed) -> np.ndarray:
    """All values, as unsigned 64-bit integers."""
    selectors = (packed.words >> np.uint64(60)).astype(np.int64)
    # A block's last word may have room left: the block's end cuts it off.
    block = np.searchsorted(packed.offsets, np.arange(len(selectors)), "right") - 1
    ends = np.cumsum(COUNTS[selectors])
    before = np.append(0, ends)[packed.offsets]
    starts = ends - COUNTS[selectors] - before[block] + block * BLOCK if len(selectors) else ends
    out = np.zeros(len(packed.offsets) * BLOCK + COUNTS[0], np.uint64)
    for selector in range(ESCAPE):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for i in range(COUNTS[selector] if len(mine) else 0):
            # Room beyond the end of a block holds zeros and must not reach the next one.
            keep = mine if i == 0 else mine[starts[mine] + i < (block[mine] + 1) * BLOCK]
            out[starts[keep] + i] = packed.words[keep] >> np.uint64(i * WIDTHS[selector]) & mask
    out[starts[selectors == ESCAPE]] = packed.escapes
    return out[: packed.size]
