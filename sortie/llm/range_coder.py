"""Range coder for token ids that mixes order-2, order-1 and order-0 predictions.

Blocks are coded independently: each starts with an empty model, so any block can be read alone.
A block is cut into strands of consecutive ids that are coded in step, one numpy operation for the
same place in every strand, and all strands teach one model. The code interval of the next id is
cut by three predictions. Order 2 and order 1 each name the id that most often followed the same
two ids or the same one; order 0 spreads the rest by how often ids have occurred in the block. How
much each gets is learned from how often it was right when both were as sure as they are now. The
model takes in what was coded at a growing distance, then every ``STRIDE`` places up to the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 21  # ids in a block, about
STRANDS = 2048  # strands of a full block
SHORTEST = 256  # ids in a strand of a small block
STRIDE = 64  # places coded with an unchanged model
SLOTS = 1 << 18  # contexts kept by order 2
SURE = 15  # highest count of how sure a guess is; fits into the low four bits of a guess
U = np.uint64
HALF = U(32)
LOW32 = U(0xFFFFFFFF)


class _Mixer:
    """The three models of a block and their shares of the code interval, which has ``1 << self.all`` units."""

    def __init__(self, n_ids: int):
        self.n_ids, self.bits = n_ids, n_ids.bit_length() + 3
        self.all = self.bits + 6
        self.guess = [np.zeros(n, np.int32) for n in (n_ids, SLOTS)]  # the next id, and in the low bits how sure
        self.sure = [np.zeros(n, np.int32) for n in (n_ids, SLOTS)]
        self.seen = np.zeros(n_ids, np.int64)
        self.right = np.tile(np.array([1.0, 1.0, 2.0]), (2 * (SURE + 1) ** 2, 1))
        self._share()

    def _share(self) -> None:
        """Units of every id under order 0, each at least one, and of the three orders for every state."""
        units = self.seen * ((1 << self.bits) - self.n_ids) // (self.seen.sum() + self.n_ids // 32 + 1)
        units += ((1 << self.bits) - units.sum()) // self.n_ids
        units[0] += (1 << self.bits) - units.sum()
        self.begin = np.append(0, np.cumsum(units))
        least = 1 << self.bits  # lets order 0 give each id a unit
        part = self.right / self.right.sum(axis=1, keepdims=True) * ((1 << self.all) - 3 * least)
        self.two = part[:, 0].astype(np.int64) + least
        self.both = self.two + part[:, 1].astype(np.int64) + least

    def predict(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """After ids ``b`` and ``a``: the slot of order 2, the guesses of orders 1 and 2, and the state they are in."""
        slot = (a * 40503 + b * 9973) & (SLOTS - 1)
        g, h = self.guess[0][a], self.guess[1][slot]
        one, two = g >> 4, h >> 4
        return slot, one, two, (((h & SURE) << 4 | (g & SURE)) << 1) + (one == two)

    def learn(self, x: np.ndarray, a: np.ndarray, predicted: tuple[np.ndarray, ...]) -> None:
        """Take in ids ``x`` that followed ``a`` and what was predicted. A guess that was wrong too often gives way."""
        slot, one, two, state = predicted
        by_one, by_two = one == x, two == x
        outcome = np.where(by_two, 0, 2 - by_one)
        self.right += np.bincount(state * 3 + outcome, minlength=self.right.size).reshape(self.right.shape)
        for guess, sure, key, old, hit in zip(self.guess, self.sure, (a, slot), (one, two), (by_one, by_two)):
            np.add.at(sure, key, hit.astype(np.int32) * 2 - 1)
            now = sure[key]
            sure[key] = kept = np.clip(now, 0, SURE)
            guess[key] = old << 4 | kept
            lost = np.flatnonzero((now < 0) & ~hit)
            guess[key[lost]] = x[lost] << 4
        self.seen += np.bincount(x, minlength=self.n_ids)
        self._share()


def _stretches(steps: int) -> Iterator[tuple[int, int]]:
    """Places between which the model stays the same."""
    at = 0
    while at < steps:
        end = min(steps, at + min(max(at, 1), STRIDE))
        yield at, end
        at = end


def _grid(n: int) -> tuple[int, int]:
    """Places in a strand and strands of a block of ``n`` ids."""
    steps = -(-n // min(STRANDS, -(-n // SHORTEST)))
    return steps, -(-n // steps)


def _carry(words: np.ndarray, at: np.ndarray) -> None:
    """Add one to the words before these places, and to those before them that overflow."""
    while len(at):
        at = at - 1
        words[at] += np.uint32(1)
        at = at[words[at] == 0]


def _encode_block(ids: np.ndarray, n_ids: int) -> bytes:
    steps, strands = _grid(len(ids))
    grid = np.zeros((steps + 2, strands), np.int64)  # two zeros precede each strand
    grid[2:] = np.append(ids, np.zeros(steps * strands - len(ids), ids.dtype)).reshape(strands, steps).T
    mix = _Mixer(n_ids)
    low, width = np.zeros(strands, U), np.full(strands, U(2**64 - 1))
    room = steps + 1
    words, first = np.zeros(strands * room, np.uint32), np.arange(strands) * room
    used = first.copy()
    for since, until in _stretches(steps):
        x, a, b = (grid[since + k:until + k].ravel() for k in (2, 1, 0))
        _, one, two, state = predicted = mix.predict(a, b)
        both, top = mix.both[state], mix.two[state]
        rest = (1 << mix.all) - both
        start = both + (mix.begin[x] * rest >> mix.bits)
        end = both + (mix.begin[x + 1] * rest >> mix.bits)
        by_two, by_one = two == x, one == x
        start = np.where(by_two, 0, np.where(by_one, top, start))
        size = np.where(by_two, top, np.where(by_one, both, end)) - start
        for start, size in zip(start.astype(U).reshape(-1, strands), size.astype(U).reshape(-1, strands)):
            unit = width >> U(mix.all)
            start *= unit
            low += start
            _carry(words, used[low < start])
            width = unit * size
            go = np.flatnonzero(width <= LOW32)
            words[used[go]] = low[go] >> HALF
            used[go] += 1
            low[go] <<= HALF
            width[go] <<= HALF
        mix.learn(x, a, predicted)
    low += LOW32  # the rest of the code may be zeros
    _carry(words, used[low < LOW32])
    words[used] = low >> HALF
    sizes = used + 1 - first
    body = words.reshape(strands, room)[np.arange(room) < sizes[:, None]]
    return zlib.crc32(ids.astype("<u4").tobytes()).to_bytes(4, "little") + sizes.astype("<u4").tobytes() + body.astype("<u4").tobytes()


def _decode_block(block: bytes, n: int, n_ids: int) -> np.ndarray:
    steps, strands = _grid(n)
    room = steps + 2
    sizes = np.frombuffer(block, "<u4", strands, 4)
    words = np.zeros((strands, room), U)
    words[np.arange(room) < sizes[:, None]] = np.frombuffer(block, "<u4", offset=4 + 4 * strands)
    code, width = words[:, 0] << HALF | words[:, 1], np.full(strands, U(2**64 - 1))
    words, used = words.ravel(), np.arange(strands) * room + 2
    grid = np.zeros((steps + 2, strands), np.int64)
    mix = _Mixer(n_ids)
    last = (1 << mix.all) - 1
    for since, until in _stretches(steps):
        holder = np.repeat(np.arange(n_ids, dtype=np.int32), np.diff(mix.begin))
        for i in range(since, until):
            _, one, two, state = mix.predict(grid[i + 1], grid[i])
            both, top = mix.both[state], mix.two[state]
            rest = last + 1 - both
            unit = width >> U(mix.all)
            place = np.minimum((code // unit).astype(np.int64), last)
            x = holder[((np.maximum(place - both, 0) + 1 << mix.bits) - 1) // rest]
            start = both + (mix.begin[x] * rest >> mix.bits)
            end = both + (mix.begin[x + 1] * rest >> mix.bits)
            by_two, by_one = place < top, place < both
            grid[i + 2] = np.where(by_two, two, np.where(by_one, one, x))
            start = np.where(by_two, 0, np.where(by_one, top, start))
            size = np.where(by_two, top, np.where(by_one, both, end)) - start
            code -= unit * start.astype(U)
            width = unit * size.astype(U)
            go = np.flatnonzero(width <= LOW32)
            code[go] = code[go] << HALF | words[used[go]]
            used[go] += 1
            width[go] <<= HALF
        x, a, b = (grid[since + k:until + k].ravel() for k in (2, 1, 0))
        mix.learn(x, a, mix.predict(a, b))
    return grid[2:].T.ravel()[:n].astype("<u4")


def encode(ids: np.ndarray, n_ids: int) -> list[bytes]:
    """Coded blocks of an array of ids below ``n_ids``, each with its checksum in front."""
    size = -(-len(ids) // max(1, round(len(ids) / BLOCK)))
    return [_encode_block(ids[at:at + size], n_ids) for at in range(0, len(ids), size or 1)]


def decode(blocks: list[bytes], n: int, n_ids: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` was given. A block that fails its checksum is an error."""
    out = np.empty(n, np.uint32)
    size = -(-n // max(1, len(blocks)))
    for k, block in enumerate(blocks):
        have = _decode_block(block, min(size, n - k * size), n_ids)
        if zlib.crc32(have.tobytes()).to_bytes(4, "little") != block[:4]:
            raise ValueError(f"block {k} is damaged: its ids do not match their checksum")
        out[k * size:k * size + len(have)] = have
    return out
