"""A fixed public vocabulary as byte strings, and all its matches inside many words at once.

Segments are whole words with the spaces before them, as the vocabulary writes
them, and single tabs and line breaks, which only byte pieces spell.  Together
they are the whole text after one more space.  Every single byte is a piece, so
every segment has at least one segmentation.
"""

from __future__ import annotations

import os
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderlake.llm.words import mixed, text_bytes, word_bounds

#: Sums are scaled anew after so many bytes, so that those of long segments stay within a double's range.
RESCALED = 16
_BASE, _SLOTS = 0x9E3779B97F4A7C17, 20
_VALUE = mixed(np.arange(256, dtype=np.uint64), 11)
#: Tab, newline, vertical tab and form feed are in no longer piece.
_ALONE = np.isin(np.arange(256), range(0x09, 0x0D))
#: Few pieces have more bytes; they are looked up only where their first bytes match.
_MOST = 16


def vocabulary_file(folder: str | None = None) -> str:
    """The SentencePiece model in the tokenizer folder, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Segments(NamedTuple):
    """Distinct segments one after the other, and for each segment of the texts its number and its text's."""

    data: np.ndarray
    bounds: np.ndarray
    word_segment: np.ndarray
    word_text: np.ndarray


def distinct_segments(texts: pa.Array, blanks: bool = True) -> Segments:
    """The texts, each that is not empty after one more space, as numbers of distinct segments.

    Without `blanks` only their words count, each after a single space.
    """
    data, bounds = text_bytes(texts)
    filled = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][filled], 32)
    bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
    if blanks:
        space, alone = data == 32, _ALONE[data]
        opens = space | alone
        opens[1:] = alone[1:] | alone[:-1] | (space[1:] & ~space[:-1])
        opens[bounds[:-1][filled]] = True
        start = np.flatnonzero(opens)
        end = np.append(start, len(data))[1:]
    else:
        start, end = word_bounds(data, bounds)
        start -= 1
        data[start] = 32
    total = np.zeros(len(data) + 1, np.uint64)
    power, inverse = _powers(len(data) + 1)
    np.cumsum(_VALUE[data] * power[: len(data)], out=total[1:])
    hashed = mixed((total[end] - total[start]) * inverse[start])
    _, at, same = np.unique(hashed, return_index=True, return_inverse=True)
    size = (end - start)[at]
    edges = np.concatenate([[0], np.cumsum(size)])
    source = np.repeat(start[at] - edges[:-1], size) + np.arange(edges[-1])
    return Segments(data[source], edges, same, np.searchsorted(bounds, start, side="right") - 1)


_held = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_held[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 3 << 19), base, np.uint64)
            steps[0] = 1
            _held[i] = np.multiply.accumulate(steps)
    return _held[0], _held[1]


def _hashes(pieces: Collection[bytes]) -> np.ndarray:
    power, _ = _powers(64)
    return mixed(np.array([int((_VALUE[list(p)] * power[: len(p)]).sum()) for p in pieces], np.uint64))


class Cuts(NamedTuple):
    """All matches of pieces, from place to place; those that start `n` bytes into their segment are first[n] to first[n + 1].

    A segment has a place before each of its bytes and one at its end.
    """

    origin: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray


class Vocabulary:
    """Pieces by number, found by the hash of their bytes."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self.first_merge = 1 + max(i for i in range(self.size) if model.is_byte(i))
        pieces = {}
        for i in range(self.size):
            if model.is_byte(i):
                pieces.setdefault(bytes([int(model.id_to_piece(i)[3:5], 16)]), i)
        for i in range(self.size):
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
                pieces[model.id_to_piece(i).replace("▁", " ").encode()] = i
        self.text = dict(sorted((i, p) for p, i in pieces.items()))
        self.text |= {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) for i in range(self.size) if model.is_byte(i)}
        self.longest = max(map(len, pieces))
        self.hashes, self.ids = _hashes(pieces), np.array(list(pieces.values()), np.int32)
        self.long = _hashes({p[:_MOST] for p in pieces if len(p) > _MOST})
        self.slots = np.full(1 << _SLOTS, -1, np.int32)
        self.next = np.full(len(pieces), -1, np.int32)
        for i, slot in enumerate((self.hashes >> np.uint64(64 - _SLOTS)).astype(np.int64)):
            self.next[i] = self.slots[slot]
            self.slots[slot] = i

    def _find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and the pieces' numbers."""
        slot = self.slots[(hashed >> np.uint64(64 - _SLOTS)).astype(np.int64)]
        open_ = np.flatnonzero(slot >= 0)
        entry, found, ids = slot[open_], [], []
        while len(open_):
            hit = self.hashes[entry] == hashed[open_]
            found.append(open_[hit])
            ids.append(self.ids[entry[hit]])
            entry = self.next[entry]
            more = (entry >= 0) & ~hit
            open_, entry = open_[more], entry[more]
        return (np.concatenate(found), np.concatenate(ids)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int32))

    def cuts(self, segments: Segments) -> Cuts:
        data, bounds = segments.data, segments.bounds
        power, inverse = _powers(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * power[: len(data)], out=total[1:])
        size = np.diff(bounds)
        number = np.repeat(np.arange(len(size)), size)
        start, room = np.arange(len(data)), bounds[1:][number] - np.arange(len(data))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
        for length in range(1, self.longest + 1):
            start = start[room[start] >= length]
            hashed = mixed((total[start + length] - total[start]) * inverse[start])
            hit, ids = self._find(hashed)
            found.append((start[hit], np.full(len(hit), length), ids))
            if length == _MOST:
                start = start[np.isin(hashed, self.long)]
        start, length, piece = (np.concatenate(x) for x in zip(*found))
        most = int(size.max(initial=0))
        offset = (start - bounds[number[start]]).astype(np.uint16 if most < 1 << 16 else np.int64)
        order = np.argsort(offset, kind="stable")
        origin = (start + number[start])[order]
        first = np.concatenate([[0], np.cumsum(np.bincount(offset, minlength=most))])
        return Cuts(origin, origin + length[order], piece[order], first, bounds[:-1] + np.arange(len(size)), bounds[1:] + np.arange(len(size)))


def forward_sums(cuts: Cuts, probability: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of all ways from a segment's begin to each place together, as (sum, scale, block).

    The logarithm at a place is log(sum[place]) + scale[block[place]].  With a
    row of probabilities for each piece, each column has its own sums.
    """
    size = cuts.end - cuts.begin
    blocks = size // RESCALED + 1
    base = np.cumsum(blocks) - blocks
    inside = np.arange(len(size) + size.sum()) - np.repeat(cuts.begin, size + 1)
    block = np.repeat(base, size + 1) + inside // RESCALED
    total = np.zeros((len(inside), *probability.shape[1:]))
    scale = np.zeros((blocks.sum(), *probability.shape[1:]))
    total[cuts.begin] = 1
    reach = np.arange((cuts.target - cuts.origin).max(initial=0))
    long = np.flatnonzero(size >= RESCALED)
    for offset in range(len(cuts.first)):
        if offset and offset % RESCALED == 0:
            long = long[size[long] >= offset]
            here = cuts.begin[long] + offset
            by = np.where(total[here] > 0, total[here], 1)
            # Places beyond a segment's end stand for the end, which gets the same value each time.
            ahead = np.minimum(here[:, None] + reach, cuts.end[long][:, None])
            total[ahead] = total[ahead] / by[:, None]
            scale[block[here]] = scale[block[here] - 1] + np.log(by)
        if offset + 1 < len(cuts.first):
            now = slice(cuts.first[offset], cuts.first[offset + 1])
            total[cuts.target[now]] += total[cuts.origin[now]] * probability[cuts.piece[now]]
    return total, scale, block
