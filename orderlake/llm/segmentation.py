"""SentencePiece encoding with sampled segmentations, and decoding.

A text's lattice holds every way to cut it, white space included, into pieces of
a fixed public vocabulary.  The sampler draws k different segmentations of the whole
text without replacement: each segmentation's log-probability is perturbed by
Gumbel noise, and the k largest are found without listing the others.  This is
a best-first (A*) search over sets of segmentations.  The largest value of a
set can be drawn before any of its members, so only the set with the best
value is opened.  Taking a segmentation splits what is left of its set by the
first cut at which the others differ.

All texts of an Arrow batch are searched together in numpy.  The random
numbers come from a row's key and the place in its text, so they do not depend
on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.lattice import Vocabulary, distinct_segments, forward_sums, vocabulary_file
from orderlake.llm.words import in_chunks, mixed

#: Bytes of text searched at once; the search takes over a hundred times as much memory.
CHUNK = 1 << 18
_SCHEMA = "id long, sample int, pieces array<int>, log_probability double, inclusion double"


def rank_probabilities(vocabulary: Vocabulary) -> np.ndarray:
    """Zipf's law over the vocabulary, which lists frequent pieces first; single bytes are rare."""
    weight = 1.0 / (np.arange(vocabulary.size) + 10.0)
    weight[: vocabulary.first_merge] = 1e-7
    return weight / weight.sum()


class _Lattice(NamedTuple):
    """Cuts that end at each place, likeliest first, with their share of the ways to reach it."""

    first: np.ndarray
    origin: np.ndarray
    piece: np.ndarray
    share: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def _lattice(segments, vocabulary: Vocabulary, probability: np.ndarray) -> _Lattice:
    cuts = vocabulary.cuts(segments)
    origin, target, piece = cuts.origin, cuts.target, cuts.piece
    forward, scale, block = forward_sums(cuts, probability)
    share = forward[origin] * probability[piece] / forward[target] * np.exp(scale[block[origin]] - scale[block[target]])
    # One integer sorts by place, then share, then length, so that equal shares have an order too.
    order = np.argsort((target << 25) | ((1 - share) * 0xFFFFF).astype(np.int64).clip(0) << 5 | (target - origin))
    return _Lattice(np.concatenate([[0], np.cumsum(np.bincount(target, minlength=len(forward)))]), origin[order], piece[order], share[order], cuts.begin, cuts.end)


def _uniform(*parts: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the parts alone."""
    state = np.zeros(1, np.uint64)
    for i, part in enumerate(parts):
        state = mixed(state ^ np.asarray(part).astype(np.uint64), i)
    return ((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


class _Paths(NamedTuple):
    """Cuts of one segmentation for each text, word by word and from a word's end to its begin."""

    edge: np.ndarray
    word: np.ndarray
    text: np.ndarray


def _walk(lattice: _Lattice, word: np.ndarray, place: np.ndarray, begin: np.ndarray, seed: np.ndarray, nth: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw cuts from each place back to its word's begin; edges with the word's position in the input."""
    at = np.flatnonzero(place > begin)
    edges, owners, place = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], place.copy()
    while len(at):
        here = place[at]
        edge, left = lattice.first[here], _uniform(seed[at], word[at], here - begin[at], np.int64(nth))
        last = lattice.first[here + 1] - 1
        open_ = np.flatnonzero((left >= lattice.share[edge]) & (edge < last))
        while len(open_):
            left[open_] -= lattice.share[edge[open_]]
            edge[open_] += 1
            open_ = open_[(left[open_] >= lattice.share[edge[open_]]) & (edge[open_] < last[open_])]
        edges.append(edge)
        owners.append(at)
        place[at] = lattice.origin[edge]
        at = at[place[at] > begin[at]]
    edge, owner = np.concatenate(edges), np.concatenate(owners)
    # Steps come round by round: put each word's together, keeping their order.
    count = np.bincount(owner, minlength=len(word))
    base = np.cumsum(count) - count
    step = np.concatenate([np.zeros(0, np.int64), *(np.full(len(o), i - 1) for i, o in enumerate(owners) if i)])
    out = np.empty(len(edge), np.int64)
    out[base[owner] + step] = edge
    return out, np.repeat(np.arange(len(word)), count)


def _truncated(mass: np.ndarray, bound: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Largest perturbed value of sets with these log-masses, given that it is below `bound`."""
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        value = mass - np.log(np.exp(mass - bound) - np.log(uniform))
    return np.where(np.isneginf(mass), -np.inf, value)


def _log_rest(taken: np.ndarray) -> np.ndarray:
    """Log of what shares near 1 leave over; below rounding error nothing is left."""
    rest = 1 - taken
    with np.errstate(divide="ignore"):
        return np.log(np.where(rest > 1e-12, rest, 0))


class _Opened(NamedTuple):
    """A taken segmentation of some texts, with the best value left behind each of its cuts."""

    paths: _Paths
    first: np.ndarray
    before: np.ndarray
    value: np.ndarray
    branch: np.ndarray
    banned: np.ndarray


def _first_of(text: np.ndarray, count: int) -> np.ndarray:
    return np.searchsorted(text, np.arange(count + 1))


def _open(lattice: _Lattice, paths: _Paths, taken: np.ndarray, branch: np.ndarray, banned: np.ndarray, seed: np.ndarray, nth: int) -> tuple[_Opened, np.ndarray]:
    """Values of the sets that are left when each text's path, worth `taken`, goes out."""
    count = len(taken)
    first = _first_of(paths.text, count)
    share = lattice.share[paths.edge]
    logs = np.log(share)
    total = np.concatenate([[0], np.cumsum(logs)])
    before = total[:-1] - total[first[paths.text]]
    used = share.copy()
    has = np.flatnonzero(np.diff(first) > 0)
    at = first[has] + np.maximum(branch[has], 0)
    used[at] += np.where(banned[has] >= 0, lattice.share[banned[has]], 0).sum(axis=1)
    place = np.arange(len(paths.edge)) - first[paths.text]
    value = _truncated(before + _log_rest(used), taken[paths.text], _uniform(seed[paths.text], place, np.int64(1000 + nth)))
    value[place < branch[paths.text]] = -np.inf
    return _Opened(paths, first, before, value, branch, banned), np.bincount(paths.text, logs, minlength=count)


def _best(opened: _Opened) -> tuple[np.ndarray, np.ndarray]:
    """For each text the largest value left, and the cut behind which it lies."""
    count = len(opened.first) - 1
    top, at = np.full(count, -np.inf), np.zeros(count, np.int64)
    has = np.flatnonzero(np.diff(opened.first) > 0)
    if len(has):
        top[has] = np.maximum.reduceat(opened.value, opened.first[has])
        hits = np.flatnonzero(opened.value == top[opened.paths.text])
        text, nth = np.unique(opened.paths.text[hits], return_index=True)
        at[text] = hits[nth]
    return top, at


def sampled(texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, probability: np.ndarray, k: int):
    """Yield (sample, text numbers, pieces, first piece of each text, log-probability, inclusion) for up to k samples."""
    segments = distinct_segments(texts)
    lattice = _lattice(segments, vocabulary, probability)
    count, seed = len(texts), mixed(keys.astype(np.int64).view(np.uint64), 3)
    word_first = np.searchsorted(segments.word_text, np.arange(count + 1))
    word = np.arange(len(segments.word_text)) - word_first[segments.word_text]
    begin, end = lattice.begin[segments.word_segment], lattice.end[segments.word_segment]

    edge, owner = _walk(lattice, word, end, begin, seed[segments.word_text], 0)
    value = -np.log(-np.log(_uniform(seed, np.int64(7))))
    opened, weight = _open(lattice, _Paths(edge, owner, segments.word_text[owner]), value, np.full(count, -1), np.full((count, k), -1), seed, 0)
    samples, taken = [opened], [(np.arange(count), value, weight, opened.paths)]
    for nth in range(1, k + 1):
        best = [_best(o) for o in samples]
        tops = np.stack([top for top, _ in best])
        parent, threshold = tops.argmax(axis=0), tops.max(axis=0)
        if nth == k:
            break
        # Keep the parent's cuts before the branch, cut differently there, and go on freely.
        at = np.stack([a for _, a in best])[parent, np.arange(count)]
        alive = np.flatnonzero(np.isfinite(threshold))
        kept, new_place, new_word, branch, banned = [], np.zeros(count, np.int64), np.zeros(count, np.int64), np.full(count, -1), np.full((count, k), -1)
        head_edge, head_word, head_text = [], [], []
        for number, source in enumerate(samples):
            chosen = alive[parent[alive] == number]
            if not len(chosen):
                continue
            spot = at[chosen]
            own = source.paths.edge[spot]
            branch[chosen] = spot - source.first[chosen]
            again = source.branch[chosen] == branch[chosen]
            banned[chosen] = np.where(again[:, None], source.banned[chosen], -1)
            banned[chosen, number] = own
            source.value[spot] = -np.inf
            here = np.searchsorted(lattice.first, own, side="right") - 1
            new_word[chosen] = source.paths.word[spot]
            # Draw among the place's other cuts.
            share_left = 1 - np.where(banned[chosen] >= 0, lattice.share[banned[chosen]], 0).sum(axis=1)
            left = _uniform(seed[chosen], branch[chosen], np.int64(5000 + nth)) * share_left
            pick = np.full(len(chosen), -1)
            for step in range(int((lattice.first[here + 1] - lattice.first[here]).max())):
                edge = lattice.first[here] + step
                free = (edge < lattice.first[here + 1]) & ~(banned[chosen] == edge[:, None]).any(axis=1)
                share = np.where(free, lattice.share[np.minimum(edge, len(lattice.share) - 1)], 0)
                pick = np.where(free & ((pick < 0) | (left >= 0)), edge, pick)
                left = np.where(free, left - share, left)
            new_place[chosen] = pick
            inside = np.zeros(count, bool)
            inside[chosen] = True
            limit = np.zeros(count, np.int64)
            limit[chosen] = spot
            keep = np.flatnonzero(inside[source.paths.text] & (np.arange(len(source.paths.edge)) < limit[source.paths.text]))
            head_edge += [source.paths.edge[keep], pick]
            head_word += [source.paths.word[keep], new_word[chosen]]
            head_text += [source.paths.text[keep], chosen]
        if not len(alive):
            break
        # The rest of the branch's word, and all later words.
        live = np.zeros(count, bool)
        live[alive] = True
        later = np.flatnonzero(live[segments.word_text] & (np.arange(len(word)) >= new_word[segments.word_text]))
        from_ = end[later].copy()
        cut_word = later == new_word[segments.word_text[later]]
        from_[cut_word] = lattice.origin[new_place[segments.word_text[later[cut_word]]]]
        edge, owner = _walk(lattice, word[later], from_, begin[later], seed[segments.word_text[later]], nth)
        edges, words, owners = (np.concatenate(x) for x in (head_edge + [edge], head_word + [later[owner]], head_text + [segments.word_text[later[owner]]]))
        # Kept cuts, the new one and the walk are each in order already; a stable sort by word joins them.
        order = np.argsort(words, kind="stable")
        paths = _Paths(edges[order], words[order], owners[order])
        opened, weight = _open(lattice, paths, threshold, branch, banned, seed, nth)
        samples.append(opened)
        taken.append((alive, threshold, weight, paths))
    for nth, (alive, _, weight, paths) in enumerate(taken, 1):
        # Each word's cuts run from its end: turn them round.
        starts = np.flatnonzero(np.diff(paths.word, prepend=-1))
        size = np.diff(np.append(starts, len(paths.word)))
        turned = np.repeat(2 * starts + size - 1, size) - np.arange(len(paths.word))
        with np.errstate(over="ignore"):
            inclusion = np.where(np.isfinite(threshold), -np.expm1(-np.exp(weight - threshold)), 1.0)
        yield nth, alive, lattice.piece[paths.edge[turned]], _first_of(paths.text, count), weight, inclusion


def sampled_segmentations(docs: DataFrame, k: int = 2, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Rows (id, sample, pieces, log_probability, inclusion): up to k different segmentations of each text.

    Samples come in the order of their perturbed values, so the first alone is
    a fair draw.  `inclusion` is the chance that a segmentation is among the k
    at this text's threshold; probability over inclusion weights estimates
    over all segmentations.  A text with fewer than k segmentations gives all
    of them.  NULL and empty texts have the single empty segmentation.
    Rows without an id are left out; repeated rows are sampled alike.
    """
    path = vocabulary_file(folder)

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        vocabulary = Vocabulary(path)
        probability = rank_probabilities(vocabulary)
        for batch in batches:
            for chunk in in_chunks(batch, "text", CHUNK):
                ids = chunk.column("id").to_numpy()
                for nth, alive, pieces, first, weight, inclusion in sampled(chunk.column("text"), ids, vocabulary, probability, k):
                    # Texts that this sample lacks have no pieces, so leaving them out keeps the offsets valid.
                    offsets = np.append(first[:-1][alive], len(pieces)).astype(np.int32)
                    yield pa.record_batch(
                        {
                            "id": pa.array(ids[alive]),
                            "sample": pa.array(np.full(len(alive), nth, np.int32)),
                            "pieces": pa.ListArray.from_arrays(pa.array(offsets), pa.array(pieces.astype(np.int32))),
                            "log_probability": pa.array(weight[alive]),
                            "inclusion": pa.array(inclusion[alive]),
                        }
                    )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    return rows.mapInArrow(sample, _SCHEMA)


def spelled(pieces: Column, folder: str | None = None) -> Column:
    """The exact text that a column of pieces was made from."""
    path = vocabulary_file(folder)

    def spell(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text = Vocabulary(path).text
        for rows in series:
            numbers = rows.flatten().to_numpy()
            ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
            found = (b"".join(map(text.__getitem__, numbers[a:b].tolist())) for a, b in pairwise([0, *ends]))
            # Every text was encoded after one more space.
            yield pa.array([t.decode("utf-8", "replace").removeprefix(" ") if known else None for t, known in zip(found, rows.is_valid().to_pylist())], pa.string())

    return F.arrow_udf(spell, "string")(pieces)


def decoded(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """Replace `pieces` by the `text` they spell, white space included."""
    kept = [c for c in encoded.columns if c not in ("pieces", "text")]
    return encoded.select(*kept, spelled(F.col("pieces"), folder).alias("text"))
