"""Removal of passages that an earlier document holds already, word for word.

A suffix automaton of reference texts says, for each word of a document that is
read through it, how many words up to there the references hold in a row. Where
these are at least ``WINDOW``, the words go.

All documents are references for later ones, so the references are sharded, and a
document only needs the shards that can hold something of it. Short fingerprints
of all windows, counted over the corpus, tell which windows may occur in another
document and which shard is theirs; stretches of one shard travel there together,
and what a block of documents repeats travels once. Within a shard, stretches are
read in the order of documents, and what is new in one joins the automaton for the
next. So unique text never leaves its block, and fingerprints decide nothing.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.census import Tally, count_keys, deal, known_totals
from caseflow.llm.words import Words, mix, split_words, windows

#: Words in a row that make a passage.
WINDOW = 13
#: Times per block from which on a window counts as frequent. Frequent windows have a shard each, by hash.
FREQUENT = 16
#: Tasks that shards are dealt to, at most.
MOST_TASKS = 10_000
#: Documents without an id come last, and none of them is earlier than another.
LAST = (1 << 63) - 1

_PLACE = np.dtype([("row", "<i4"), ("start", "<i4"), ("doc_id", "<i8")])
_SPAN = np.dtype([("row", "<i4"), ("start", "<i4"), ("size", "<i4")])


class SuffixAutomaton:
    """All runs of words in the sequences added so far."""

    def __init__(self):
        self.following: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.following.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """State of exactly the runs that ``state`` followed by ``word`` holds."""
        target = self.following[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.following[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.following[last]:
                last = self._split(last, word)
                continue
            state, last = last, self._state({}, 0, self.length[last] + 1)
            while state >= 0 and word not in self.following[state]:
                self.following[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._split(state, word)

    def matches(self, words: list[bytes], longest: int) -> list[bool]:
        """For each of ``words``, whether the ``longest`` words up to it stand in an added sequence."""
        following, link, length = self.following, self.link, self.length
        state, matched, found = 0, 0, []
        for word in words:
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            found.append(matched >= longest)
        return found


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true values begins and ends."""
    edges = np.diff(marked.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _block(table: pa.Table) -> pa.Table:
    """A block's documents, in the same order each time they are read."""
    return table.sort_by("row").combine_chunks()


def _words(table: pa.Table) -> Words:
    """Words of all documents of a block."""
    column = pa.concat_arrays(table["text"].chunks)
    return next(split_words(column, lower=False, limit=1 << 62))


def _tally(size: int):
    def tally(table: pa.Table) -> list[Tally]:
        value, row = windows(_words(_block(table)), size)
        order = np.argsort(value, kind="stable")
        value, row = value[order], row[order]
        first = np.flatnonzero(np.append(True, value[1:] != value[:-1])[: len(value)])
        last = np.append(first[1:], len(value))[: len(first)] - 1
        return [Tally(value[first], 1 + (row[first] != row[last]), exact=False)]

    return tally


def _shards(blocks: int):
    """Reply to blocks: each shared window's shard, the first block that holds it, or -1."""

    def reply(keys: np.ndarray, totals: np.ndarray, place: np.ndarray, block: np.ndarray) -> np.ndarray:
        shard = np.full(len(keys), blocks)
        np.minimum.at(shard, place, block)
        held_by = np.bincount(place, minlength=len(keys))
        spread = (mix(keys.astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)
        shard = np.where((held_by > FREQUENT) & (2 * held_by > blocks), spread, shard)
        return np.where(totals > 1, shard, -1)

    return reply


def _send(size: int):
    """Task function: stretches of a block's documents that other documents may hold, by shard."""

    def send(texts: pa.Table, replies: pa.Table) -> pa.Table:
        texts = _block(texts)
        words = _words(texts)
        value, row = windows(words, size)
        _, place = np.unique(value, return_inverse=True)
        shard = known_totals(replies, 1)[0].counts[place]
        bounds = words.bounds()
        doc_ids = texts["doc_id"].fill_null(LAST).to_numpy()
        # The n-th window of a text starts at its n-th word.
        first = np.searchsorted(row, np.arange(len(texts)))
        start = np.arange(len(row)) - first[row]
        new = np.append(True, (shard[1:] != shard[:-1]) | (row[1:] != row[:-1]))[: len(row)]
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(row))[: len(begins)]
        begins, ends = begins[shard[begins] >= 0], ends[shard[begins] >= 0]
        low = bounds[row[begins]] + start[begins]
        high = low + ends - begins + size - 2
        stretches = defaultdict(list)
        data = words.data.tobytes()
        columns = (shard[begins], words.start[low], words.end[high], row[begins], start[begins], doc_ids[row[begins]])
        for own, a, b, *where in zip(*(column.tolist() for column in columns)):
            stretches[own, data[a:b]].append(tuple(where))
        places = [np.array(found, dtype=_PLACE).tobytes() for found in stretches.values()]
        block = texts["block"][0].as_py() if len(texts) else 0
        return pa.table(
            {
                "shard": pa.array([own for own, _ in stretches], pa.int64()),
                "block": pa.array([block] * len(places), pa.int64()),
                "words": pa.array([text for _, text in stretches], pa.binary()),
                "places": pa.array(places, pa.binary()),
            }
        )

    return send


def _match(size: int):
    """Task function: what of a shard's stretches earlier documents hold, by block."""

    def match(table: pa.Table) -> pa.Table:
        coded = table["words"].combine_chunks().dictionary_encode()
        texts, text = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        places = [np.frombuffer(own.as_buffer(), dtype=_PLACE) for own in table["places"]]
        text = np.repeat(text, [len(own) for own in places])
        block = np.repeat(table["block"].to_numpy(), [len(own) for own in places])
        places = np.concatenate(places)
        first = np.full(len(texts), LAST)
        np.minimum.at(first, text, places["doc_id"])

        automaton = SuffixAutomaton()
        length, held = np.zeros(len(texts), dtype=np.int64), {}
        order = sorted(range(len(texts)), key=lambda k: (first[k], texts[k]))
        for _, own in groupby(order, key=first.__getitem__):
            read = []
            for k in own:
                words = texts[k].split()
                known = np.array(automaton.matches(words, size)[size - 1 :])
                length[k] = len(words)
                if known.any():
                    begins, ends = _runs(known)
                    held[k] = begins, ends - begins + size - 1
                if not known.all():
                    read.append((words, _runs(~known)))
            # Only now, as a document is no reference for itself.
            for words, (begins, ends) in read:
                for a, b in zip(begins.tolist(), ends.tolist()):
                    automaton.add(words[a : b + size - 1])

        # All but the first documents of a stretch lose it whole, the first what earlier ones hold of it.
        later = places["doc_id"] > first[text]
        spans = [(block[later], places["row"][later], places["start"][later], length[text[later]])]
        for at in np.flatnonzero(~later & np.isin(text, list(held))).tolist():
            begins, sizes = held[text[at]]
            where = np.full((2, len(begins)), [[block[at]], [places["row"][at]]])
            spans.append((*where, places["start"][at] + begins, sizes))
        block, row, start, sizes = (np.concatenate(column) for column in zip(*spans))
        order = np.argsort(block, kind="stable")
        found = np.empty(len(block), dtype=_SPAN)
        found["row"], found["start"], found["size"] = row[order], start[order], sizes[order]
        blocks, cuts = np.unique(block[order], return_index=True)
        return pa.table({"block": blocks, "spans": pa.array([own.tobytes() for own in np.split(found, cuts)[1:]], pa.binary())})

    return match


def _keep(texts: pa.Table, removed: pa.Table) -> pa.Table:
    """Task function: a block's documents without the removed words."""
    texts = _block(texts)
    words = _words(texts)
    bounds = words.bounds()
    spans = np.concatenate([np.zeros(0, _SPAN), *(np.frombuffer(own.as_buffer(), dtype=_SPAN) for own in removed["spans"])])
    first = bounds[spans["row"]] + spans["start"]
    depth = np.zeros(len(words.row) + 1, dtype=np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, first + spans["size"], -1)
    kept = np.cumsum(depth[:-1]) == 0
    # Kept words stay where they are, each but the last of a text with the byte after it, made a space.
    start, end, row = words.start[kept], words.end[kept], words.row[kept]
    spaced = end[: len(end) - 1][row[1:] == row[:-1]]
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[start] += 1
    inside[end] -= 1
    mask = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    mask[spaced] = True
    data = words.data.copy()
    data[spaced] = 32
    offsets = np.append(0, np.cumsum(mask))[words.row_starts].astype(np.int64)
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[mask].tobytes())]
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_words": np.diff(bounds),
            "n_removed": np.bincount(words.row[~kept], minlength=len(texts)),
            "text": pa.Array.from_buffers(pa.large_utf8(), len(texts), buffers).cast(pa.string()),
        }
    )


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """``documents`` (doc_id, text) without the passages that a document with a smaller doc_id holds.

    A word goes if it lies in ``size`` consecutive words that also stand in such a
    document, whole and in the same spelling; words are separated by ASCII white
    space. Documents are judged as they were, not by what is left of them.

    Returns one row per document: doc_id, n_words, n_removed and ``text``, the kept
    words joined by single spaces. Null and empty texts give an empty text. Rows
    of one doc_id don't count as repeating each other, and rows without a doc_id
    come after all others. Other columns are ignored.
    """
    dealt, blocks = deal(documents)
    dealt = dealt.withColumn("row", F.xxhash64("doc_id", "text"))
    by_block = dealt.groupBy("block")
    shards = count_keys(dealt, blocks, _tally(size), _shards(blocks))
    stretches = by_block.cogroup(shards.groupBy("block")).applyInArrow(
        _send(size), "shard long, block long, words binary, places binary"
    )
    # Few bytes mean much work here, so the number of tasks doesn't follow from the bytes.
    stretches = stretches.repartition(min(blocks, MOST_TASKS), "shard")
    removed = stretches.groupBy("shard").applyInArrow(_match(size), "block long, spans binary")
    return by_block.cogroup(removed.groupBy("block")).applyInArrow(
        _keep, "doc_id long, n_words long, n_removed long, text string"
    )
