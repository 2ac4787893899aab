"""64-bit hashes of all words of many texts at once, with numpy."""

from __future__ import annotations

import numpy as np

# Classes of bytes: 0 separates words, and a word is a run of one other class.
BLANK = [0x20, *range(0x09, 0x0E)]
WORDS = np.ones(256, dtype=np.uint8)
WORDS[BLANK] = 0
# Letters (and all bytes of other scripts), digits and signs apart.
RUNS = np.full(256, 3, dtype=np.uint8)
RUNS[BLANK] = 0
RUNS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
RUNS[0x30:0x3A] = 2

_STEP = 1 << 20  # bytes hashed at once; a longer word is still hashed whole
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[0x41:0x5B] = _VALUES[0x61:0x7B]  # A-Z count as a-z
_VALUES[BLANK] = 0
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every bit spread over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(texts: list[str | None], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words
    begin (one more entry than texts)."""
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in encoded])])
    hashes, places, at = [], [], 0
    while at < len(data):
        stop = min(at + _STEP, len(data))
        kinds = classes[data[at:stop]]
        while kinds[-1]:  # ends between words
            blanks = np.flatnonzero(kinds == 0)
            if len(blanks):
                stop = at + int(blanks[-1]) + 1
            else:
                stop = min(stop + _STEP, len(data))
            kinds = classes[data[at:stop]]
        edges = np.flatnonzero(np.diff(kinds, prepend=np.uint8(0)))
        starts = edges[kinds[edges] > 0]
        if len(starts):
            part = data[at + starts[0] : stop]
            spans = np.diff(starts, append=stop - at)
            place = np.arange(len(part)) - np.repeat(starts - starts[0], spans)
            powers = np.cumprod(np.full(int(spans.max()) + 1, _FACTOR))
            hashes.append(np.add.reduceat(_VALUES[part] * powers[place], starts - starts[0]))
            places.append(starts + at)
        at = stop
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return mixed(np.concatenate(hashes)), np.searchsorted(np.concatenate(places), text_starts)
