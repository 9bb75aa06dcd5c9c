"""A compressed form of token ids: context mixing and range asymmetric numeral systems.

Ids are cut into blocks, each coded from a fresh start and with a checksum, so
that a damaged block costs no other.  A block is dealt to many lanes, which
advance together, one id at a time, as numpy columns; all learn from and add
to one model.

An id is compared with the one that last followed the same two ids (order 2)
and with the one that last followed the same single id (order 1).  The chances
that either is right mix what both orders know: they adapt for each pair of
how often either has lately been right.  An id that none of them predicts is
coded by how often it has come so far (order 0).

Such a code is read in the opposite order of writing.  The writer therefore
notes each id's share of the scale first and codes the notes from the end.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1 << 20  # ids
LANES = 4096
SLOTS = 18  # bits of the pairs of ids that are told apart
SURE = 8  # right predictions in a row that are told apart
BITS, SPREAD = 16, 22  # of an id and of the scale of chances, and of the scale of frequencies
LEAST = 64  # parts of the scale of chances that each outcome has at least
_HEADER = struct.Struct("<4sIII")  # mark, ids, checksum of the ids, 32-bit words of code
MARK = b"IDS3"


class DamagedBlock(ValueError):
    """A block's ids don't match its checksum, or its frame is broken."""


class _Frequencies:
    """How often ids came that nothing predicted; brought up to date ever less often."""

    def __init__(self, reads: bool) -> None:
        self.reads, self.counts, self.new = reads, np.zeros(1 << BITS, np.int64), []
        self.added = self.waiting = 0
        self._renew()

    def _renew(self) -> None:
        every = self.counts * (((1 << SPREAD) - (2 << BITS)) / max(1, self.added))
        self.ends = np.zeros((1 << BITS) + 1, np.int64)
        np.cumsum(every.astype(np.int64) + 1, out=self.ends[1:])  # each id stays possible
        self.ends[-1] = 1 << SPREAD
        if self.reads:  # the id at the start of each of 2**BITS equal parts of the scale
            shift = SPREAD - BITS
            self.first = np.cumsum(np.bincount((self.ends[1:-1] + (1 << shift) - 1) >> shift, minlength=1 << BITS)[:1 << BITS])

    def add(self, ids: np.ndarray) -> None:
        self.new.append(ids)
        self.waiting += len(ids)
        if self.waiting > self.added // 4:
            self.counts += np.bincount(np.concatenate(self.new), minlength=1 << BITS)
            self.added, self.waiting, self.new = self.added + self.waiting, 0, []
            self._renew()

    def at(self, share: np.ndarray) -> np.ndarray:
        """The ids whose parts of the scale hold ``share``."""
        ids = self.first.take(share >> (SPREAD - BITS))
        ids += self.ends.take(ids + 1) <= share
        late = np.flatnonzero(self.ends.take(ids + 1) <= share)
        ids[late] = np.searchsorted(self.ends, share[late], side="right") - 1
        return ids


class _Model:
    """What the lanes have learned.  Followers are kept as an id and, above its bits, how often in a row it has been right."""

    def __init__(self, lanes: int, reads: bool) -> None:
        self.pairs, self.singles = np.zeros(1 << SLOTS, np.int32), np.zeros(1 << BITS, np.int32)
        self.seen = np.ones((2 * SURE * SURE, 3), np.int64)  # order 2 right, only order 1 right, neither
        self.last = self.before = np.zeros(lanes, np.int64)
        self.frequencies = _Frequencies(reads)

    def predict(self) -> None:
        self.pair = (self.last * 0x9E3779B1 + self.before * 0x85EBCA77 >> 12) & ((1 << SLOTS) - 1)
        self.after_pair, self.after_single = self.pairs.take(self.pair), self.singles.take(self.last)
        self.guess, self.second = self.after_pair & 0xFFFF, self.after_single & 0xFFFF
        self.known = (((self.after_pair >> BITS) * SURE + (self.after_single >> BITS)) * 2 + (self.guess == self.second)).astype(np.int64)
        chances = self.seen[:, :2] * ((1 << BITS) - 3 * LEAST) // self.seen.sum(axis=1, keepdims=True) + LEAST
        self.starts = np.zeros((len(chances), 4), np.int64)
        np.cumsum(chances, axis=1, out=self.starts[:, 1:3])
        self.starts[:, 3] = 1 << BITS

    def shares(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the outcomes' parts of the scale of chances start, and how wide they are."""
        return self.starts[:, :3].ravel().take(at := self.known * 3 + outcome), np.diff(self.starts).ravel().take(at)

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        self.seen += np.bincount(self.known * 3 + outcome, minlength=self.seen.size).reshape(self.seen.shape)
        most = SURE - 1 << BITS
        for table, at, old, guess in ((self.pairs, self.pair, self.after_pair, self.guess), (self.singles, self.last, self.after_single, self.second)):
            table[at] = np.where(guess == ids, old + (old < most) * np.int32(1 << BITS), ids)
        self.last, self.before = ids.astype(np.int64), self.last


def _write(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lanes' last states and the code of ``ids``, which has a row for each step."""
    model, notes = _Model(ids.shape[1], False), []
    for row in ids:
        model.predict()
        outcome = np.where(row == model.guess, 0, np.where(row == model.second, 1, 2))
        missed = np.flatnonzero(outcome == 2)
        new, ends = row[missed], model.frequencies.ends
        start = ends.take(new)
        notes.append([missed.astype(np.int16), *(x.astype(np.uint32) for x in (start, ends.take(new + 1) - start, *model.shares(outcome)))])
        model.frequencies.add(new)
        model.learn(row, outcome)
    state, words = np.full(ids.shape[1], 1 << 31, np.uint64), []

    def put(state: np.ndarray, start: np.ndarray, width: np.ndarray, bits: int) -> np.ndarray:
        width = width.astype(np.uint64)
        full = np.flatnonzero(state >= width << np.uint64(63 - bits))
        words.append(state[full].astype("<u4"))
        state[full] >>= np.uint64(32)
        parts = state // width
        return (parts << np.uint64(bits)) + (state - parts * width) + start

    while notes:
        missed, start, width, chance_start, chance = notes.pop()
        state[missed] = put(state[missed], start, width, SPREAD)
        state = put(state, chance_start, chance, BITS)
    return state, np.concatenate(words[::-1])


def _read(state: np.ndarray, words: np.ndarray, steps: int) -> np.ndarray:
    """The ids that ``_write`` coded, a row for each step."""
    model, out, at = _Model(len(state), True), np.zeros((steps, len(state)), np.int32), 0

    def drop(state: np.ndarray, share: np.ndarray, start: np.ndarray, width: np.ndarray, bits: int) -> np.ndarray:
        nonlocal at
        state = (state >> np.uint64(bits)) * width.astype(np.uint64) + (share - start).astype(np.uint64)
        low = np.flatnonzero(state < 1 << 31)
        if at + len(low) > len(words):
            raise DamagedBlock("code ends too early")
        state[low] = state[low] << np.uint64(32) | words[at:at + len(low)]
        at += len(low)
        return state

    for row in out:
        model.predict()
        share = (state & np.uint64((1 << BITS) - 1)).astype(np.int64)
        outcome = (share >= model.starts[:, 1].take(model.known)).astype(np.int64) + (share >= model.starts[:, 2].take(model.known))
        state = drop(state, share, *model.shares(outcome), BITS)
        missed = np.flatnonzero(outcome == 2)
        row[:] = np.where(outcome == 0, model.guess, model.second)
        own, ends = state[missed], model.frequencies.ends
        share = (own & np.uint64((1 << SPREAD) - 1)).astype(np.int64)
        row[missed] = new = model.frequencies.at(share)
        start = ends.take(new)
        state[missed] = drop(own, share, start, ends.take(new + 1) - start, SPREAD)
        model.frequencies.add(new)
        model.learn(row, outcome)
    return out


def _lanes(n: int) -> int:
    return min(LANES, max(1, n // 256))


def encode_ids(ids: np.ndarray) -> bytes:
    """Blocks of coded ids; none for no ids.  Ids must be below 65,536."""
    if len(ids) and int(ids.max()) >= 1 << BITS:
        raise ValueError("ids must be below 65536")
    out = []
    for start in range(0, len(ids), BLOCK):
        own = ids[start:start + BLOCK]
        lanes = _lanes(len(own))
        steps = -(-len(own) // lanes)
        table = np.zeros(lanes * steps, np.int32)  # the last lane is filled up with zeros
        table[:len(own)] = own
        state, words = _write(np.ascontiguousarray(table.reshape(lanes, steps).T))
        out += [_HEADER.pack(MARK, len(own), zlib.crc32(own.astype("<u4").tobytes()), len(words)), state.astype("<u8").tobytes(), words.tobytes()]
    return b"".join(out)


def decode_ids(data: bytes | memoryview) -> np.ndarray:
    """The ids of consecutive blocks; raises DamagedBlock if one is damaged."""
    found, at = [np.empty(0, np.uint32)], 0
    while at < len(data):
        if len(data) - at < _HEADER.size:
            raise DamagedBlock("block header is cut short")
        mark, n, checksum, size = _HEADER.unpack_from(data, at)
        at += _HEADER.size
        lanes = _lanes(n)
        if mark != MARK or not 0 < n <= BLOCK or at + 8 * lanes + 4 * size > len(data):
            raise DamagedBlock("not a block of ids, or cut short")
        state, words = np.frombuffer(data, "<u8", lanes, at), np.frombuffer(data, "<u4", size, at + 8 * lanes)
        at += 8 * lanes + 4 * size
        ids = _read(state, words, -(-n // lanes)).T.ravel()[:n].astype("<u4")
        if zlib.crc32(ids.tobytes()) != checksum:
            raise DamagedBlock("checksum does not match")
        found.append(ids)
    return np.concatenate(found)
