"""A context-mixing range coder for token ids.

Ids are cut into blocks. In each block, three predictions of the next id are
mixed: the id that last followed the same two ids (order 2), the id that last
followed the same one (order 1), and the frame's id frequencies (order 0). The
weights adapt to how often each prediction was right in a similar state. A
range coder then spends about -log2(probability) bits on the id.

All adaptive state starts anew in each block, so blocks are coded side by side:
every numpy operation below handles the next id of all blocks at once.

Frame layout, little-endian: ``MAGIC``, then unsigned 32-bit numbers: ids in
the frame, ids in a block, distinct ids, and bytes of the compressed order-0
table; the table (distinct ids, then their frequencies, zlib); for each block
its CRC-32 over the ids and its number of 32-bit words; then the blocks' words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDMX1\n"
HEADER = struct.Struct("<IIII")
BLOCK_IDS = 4096
SIDE_BY_SIDE = 2048
"""Blocks coded at once, which bounds the coder's memory."""
UNIT = 20
"""The order-0 frequencies of a frame add up to 2 ** UNIT."""
PARTS = 64
"""Units of weight that the three predictions share."""
LEVELS = 4
"""Steps of trust in a remembered id: how often in a row it was right."""
SLOTS = 11
"""Each block remembers 2 ** SLOTS followers for each order."""

U64 = np.uint64
WORD, SCALE = U64(32), U64(UNIT + 6)
RENEW = U64(1 << 32)


class Mixer:
    """The adaptive state of ``lanes`` blocks that advance together."""

    def __init__(self, lanes: int):
        self.base = np.arange(lanes, dtype=np.int64) << SLOTS
        self.after_one = np.zeros(lanes << SLOTS, np.int64)
        self.after_two = np.zeros(lanes << SLOTS, np.int64)
        self.state_base = np.arange(lanes, dtype=np.int64) * (LEVELS * LEVELS)
        self.right = np.ones((3, lanes * LEVELS * LEVELS), np.int64)
        self.last = np.zeros(lanes, np.int64)
        self.mixed = np.zeros(lanes, np.int64)

    def predict(self, lanes: int) -> tuple[np.ndarray, ...]:
        """The order-2 and order-1 ids and the weights of both."""
        mask = (1 << SLOTS) - 1
        self.one = self.base[:lanes] + ((self.last[:lanes] * 40503 >> 5) & mask)
        self.two = self.base[:lanes] + (self.mixed[:lanes] & mask)
        one, two = self.after_one[self.one], self.after_two[self.two]
        self.trust_one, self.trust_two = one & (LEVELS - 1), two & (LEVELS - 1)
        self.state = self.state_base[:lanes] + self.trust_two * LEVELS + self.trust_one
        second, first, neither = (x[self.state] for x in self.right)
        total = second + first + neither
        return two >> 2, one >> 2, 1 + (PARTS - 3) * second // total, 1 + (PARTS - 3) * first // total

    def learn(self, ids: np.ndarray, is_two: np.ndarray, is_one: np.ndarray) -> None:
        """Take in the ids that came, and which prediction coded them."""
        lanes = len(ids)
        event = np.where(is_two, 0, np.where(is_one, 1, 2))
        self.right[event, self.state] += 1
        kept = ids << 2
        self.after_two[self.two] = kept + np.minimum(self.trust_two + 1, LEVELS - 1) * is_two
        hit = self.after_one[self.one] >> 2 == ids
        self.after_one[self.one] = kept + np.minimum(self.trust_one + 1, LEVELS - 1) * hit
        self.mixed[:lanes] = (self.last[:lanes] * 31013 + ids * 60493) >> 4
        self.last[:lanes] = ids


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and whole frequencies of at least 1 that add up to 2 ** UNIT."""
    symbols, counts = np.unique(ids, return_counts=True)
    room = (1 << UNIT) - len(symbols)
    if room < 0:
        raise ValueError(f"a frame can hold at most {1 << UNIT} distinct ids")
    shares = 1 + counts * room // max(1, len(ids))
    if len(symbols):
        shares[np.argmax(counts)] += (1 << UNIT) - shares.sum()
    return symbols.astype("<u4"), shares.astype("<u4")


def encode_lanes(lanes: list[np.ndarray], symbols: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Each block's code words. Only the last block may be shorter."""
    count, longest = len(lanes), len(lanes[0])
    ids = np.zeros((longest, count), np.int64)
    for lane, block in enumerate(lanes):
        ids[:len(block), lane] = block
    mixer, starts = Mixer(count), np.concatenate([[0], ends[:-1]])
    words = np.zeros((count, longest + 3), np.uint32)
    filled = np.zeros(count, np.int64)
    low, span = np.zeros(count, U64), np.full(count, ~U64(0))
    places = np.searchsorted(symbols, ids)
    for step in range(longest):
        active = count if step < len(lanes[-1]) else count - 1
        now, place = ids[step, :active], places[step, :active]
        two, one, weight_two, weight_one = mixer.predict(active)
        is_two = now == two
        is_one = (now == one) & ~is_two
        by_count = ~(is_two | is_one)
        rest = PARTS - weight_two - weight_one
        start = np.where(is_two, 0, np.where(is_one, weight_two, weight_two + weight_one) << UNIT)
        start += by_count * starts[place] * rest
        width = np.where(by_count, (ends[place] - starts[place]) * rest,
                         np.where(is_two, weight_two, weight_one) << UNIT)
        mixer.learn(now, is_two, is_one)

        part = span[:active] >> SCALE
        moved = low[:active] + start.astype(U64) * part
        for lane in np.flatnonzero(moved < low[:active]):
            carry(words[lane], filled[lane])
        part *= width.astype(U64)
        full = np.flatnonzero(part < RENEW)
        words[full, filled[full]] = moved[full] >> WORD
        filled[full] += 1
        moved[full] <<= WORD
        part[full] <<= WORD
        low[:active], span[:active] = moved, part
    every = np.arange(count)
    words[every, filled] = low >> WORD
    words[every, filled + 1] = low & U64(0xFFFFFFFF)
    return [words[lane, :filled[lane] + 2] for lane in every]


def carry(words: np.ndarray, filled: int) -> None:
    """Add one to the number that the written words form."""
    place = filled - 1
    while words[place] == 0xFFFFFFFF:
        words[place] = 0
        place -= 1
    words[place] += 1


def decode_lanes(codes: list[np.ndarray], lengths: list[int], symbols: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The blocks' ids, from their code words and numbers of ids."""
    count, longest = len(codes), lengths[0]
    words = np.zeros((count, max(map(len, codes)) + 1), U64)
    for lane, code in enumerate(codes):
        words[lane, :len(code)] = code
    mixer, starts = Mixer(count), np.concatenate([[0], ends[:-1]])
    ids = np.zeros((longest, count), np.int64)
    read = np.full(count, 2, np.int64)
    ahead, span = words[:, 0] << WORD | words[:, 1], np.full(count, ~U64(0))
    for step in range(longest):
        active = count if step < lengths[-1] else count - 1
        two, one, weight_two, weight_one = mixer.predict(active)
        part = span[:active] >> SCALE
        value = (ahead[:active] // part).astype(np.int64)
        np.minimum(value, (PARTS << UNIT) - 1, out=value)
        unit = value >> UNIT
        is_two = unit < weight_two
        by_count = unit >= weight_two + weight_one
        is_one = ~(is_two | by_count)
        rest = PARTS - weight_two - weight_one
        behind = value - (weight_two + weight_one << UNIT)
        place = np.searchsorted(ends, np.where(by_count, behind // rest, 0), side="right")
        now = np.where(by_count, symbols[place], np.where(is_two, two, one))
        start = np.where(is_two, 0, np.where(is_one, weight_two, weight_two + weight_one) << UNIT)
        start += by_count * starts[place] * rest
        width = np.where(by_count, (ends[place] - starts[place]) * rest,
                         np.where(is_two, weight_two, weight_one) << UNIT)
        mixer.learn(now, is_two, is_one)
        ids[step, :active] = now

        left = ahead[:active] - start.astype(U64) * part
        part *= width.astype(U64)
        empty = np.flatnonzero(part < RENEW)
        left[empty] = left[empty] << WORD | words[empty, read[empty]]
        read[empty] += 1
        part[empty] <<= WORD
        ahead[:active], span[:active] = left, part
    return [ids[:length, lane].astype("<u4") for lane, length in enumerate(lengths)]


def encode_frame(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """The coded frame of ``ids`` (below 2 ** 30)."""
    symbols, shares = frequencies(ids)
    blocks = [ids[i:i + block_ids] for i in range(0, len(ids), block_ids)]
    coded: list[np.ndarray] = []
    for i in range(0, len(blocks), SIDE_BY_SIDE):
        coded += encode_lanes(blocks[i:i + SIDE_BY_SIDE], symbols.astype(np.int64), np.cumsum(shares, dtype=np.int64))
    table = zlib.compress(symbols.tobytes() + shares.tobytes())
    index = np.asarray([(zlib.crc32(b.astype("<u4").tobytes()), len(c)) for b, c in zip(blocks, coded)], "<u4")
    return b"".join([MAGIC, HEADER.pack(len(ids), block_ids, len(symbols), len(table)), table, index.tobytes(),
                     *[c.astype("<u4").tobytes() for c in coded]])


def decode_frame(frame: bytes) -> np.ndarray:
    """The ids of a coded frame; a damaged block raises ``ValueError``."""
    if not frame.startswith(MAGIC):
        raise ValueError("not a frame of coded ids")
    at = len(MAGIC) + HEADER.size
    total, block_ids, distinct, table_bytes = HEADER.unpack_from(frame, len(MAGIC))
    table = np.frombuffer(zlib.decompress(frame[at:at + table_bytes]), "<u4")
    symbols, ends = table[:distinct].astype(np.int64), np.cumsum(table[distinct:], dtype=np.int64)
    at += table_bytes
    blocks = -(-total // block_ids)
    index = np.frombuffer(frame, "<u4", 2 * blocks, at).reshape(-1, 2)
    words = np.frombuffer(frame, "<u4", offset=at + index.nbytes)
    codes = np.split(words, np.cumsum(index[:, 1], dtype=np.int64)[:-1]) if blocks else []
    lengths = [min(block_ids, total - i * block_ids) for i in range(blocks)]
    found: list[np.ndarray] = []
    for i in range(0, blocks, SIDE_BY_SIDE):
        found += decode_lanes(codes[i:i + SIDE_BY_SIDE], lengths[i:i + SIDE_BY_SIDE], symbols, ends)
    for number, (block, (checksum, _)) in enumerate(zip(found, index)):
        if zlib.crc32(block.tobytes()) != checksum:
            raise ValueError(f"block {number} is damaged")
    return np.concatenate(found) if found else np.zeros(0, "<u4")
