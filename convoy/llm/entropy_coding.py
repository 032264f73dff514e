"""Range asymmetric numeral systems: numbers under a static frequency table, many interleaved states at a time.

A block's numbers are dealt to its states in turn.  All states take a step
together, so encoding and decoding are a few vector operations per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE = 20
LOWEST = np.uint64(1 << 31)
STATES = 1024
#: A checkpoint (stream position and all states) is kept every so many steps; decoding can start at any of them.
EVERY = 128


@dataclass(frozen=True)
class Table:
    """frequency[v] of 2**SCALE for each number v, and where its share starts."""

    frequency: np.ndarray
    start: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, frequency: np.ndarray) -> "Table":
        start = np.cumsum(frequency) - frequency
        return cls(frequency.astype(np.uint64), start.astype(np.uint64), np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency))


def scaled(counts: np.ndarray) -> np.ndarray:
    """Counts as whole shares of 2**SCALE, at least 1 for every number that occurs."""
    total, used = int(counts.sum()), counts > 0
    if used.sum() > 1 << SCALE:
        raise ValueError(f"more than {1 << SCALE} different numbers")
    if not total:
        return np.zeros(len(counts), dtype=np.int64)
    shares = np.where(used, np.maximum(1, np.floor(counts / total * (1 << SCALE))), 0).astype(np.int64)
    excess = int(shares.sum()) - (1 << SCALE)
    while excess > 0:  # shares raised to 1 are taken back from the largest
        top = np.argsort(-shares, kind="stable")[:1024]
        cut = np.minimum(shares[top] // 2, max(1, excess // len(top)))
        cut = np.where(np.cumsum(cut) <= excess, cut, 0)
        shares[top] -= cut
        excess -= int(cut.sum())
    shares[np.argmax(shares)] -= excess
    return shares


def encode(numbers: np.ndarray, table: Table) -> tuple[bytes, bytes]:
    """The stream of a block and its checkpoints: per checkpoint the position in the stream and the states."""
    width = min(STATES, len(numbers))
    if not width:
        return b"", b""
    states, words, kept = np.full(width, LOWEST), [], []
    written = 0
    for step in range((len(numbers) - 1) // width, -1, -1):
        part = numbers[step * width : (step + 1) * width]
        share, begin, now = table.frequency[part], table.start[part], states[: len(part)]
        over = now >= (share << np.uint64(63 - SCALE))
        out = now[over].astype("<u4")
        words.append(out)
        written += len(out)
        now = np.where(over, now >> np.uint64(32), now)
        whole = now // share
        states[: len(part)] = (whole << np.uint64(SCALE)) + (now - whole * share) + begin
        if step % EVERY == 0:
            kept.append((written, states.copy()))
    points = b"".join(np.uint64(written - after).astype("<u8").tobytes() + held.astype("<u8").tobytes() for after, held in reversed(kept))
    return np.concatenate(words[::-1]).tobytes(), points


def decode(stream: bytes, points: bytes, count: int, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """Numbers first to last (not included) of a block of ``count``, starting at the checkpoint before."""
    last = count if last is None else last
    width = min(STATES, count)
    if first >= last:
        return np.zeros(0, dtype=np.uint32)
    words = np.frombuffer(stream, dtype="<u4")
    point = first // (width * EVERY)
    held = np.frombuffer(points, dtype="<u8").reshape(-1, width + 1)[point]
    at, states, out = int(held[0]), held[1:].astype(np.uint64), []
    for step in range(point * EVERY, (last - 1) // width + 1):
        now = states[: min(width, count - step * width)]
        slot = now & np.uint64((1 << SCALE) - 1)
        part = table.owner[slot]
        now = table.frequency[part] * (now >> np.uint64(SCALE)) + slot - table.start[part]
        under = np.flatnonzero(now < LOWEST)
        now[under] = (now[under] << np.uint64(32)) | words[at : at + len(under)]
        at += len(under)
        states[: len(now)] = now
        out.append(part)
    begin = point * EVERY * width
    return np.concatenate(out)[first - begin : last - begin]
