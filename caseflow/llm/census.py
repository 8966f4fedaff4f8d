"""Corpus-wide counts, told to each block of documents for just the keys it holds.

Documents are dealt to blocks of a fixed number of bytes. A block lists its keys
(hashes of words, word pairs or passages) with their counts, sorted and cut into
ranges; each range is added up over all blocks, and every block gets the totals
of its own keys back, in the order it sent them. Rows carry many keys at once,
and no task holds more than a block or a range, however frequent a key is.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes of a block.
BLOCK_BYTES = 4 << 20
#: Blocks to a range: the ranges grow in number with the corpus, so that their sizes stay.
BLOCKS_PER_RANGE = 2


class Tally(NamedTuple):
    """Distinct sorted keys and their counts. Keys that ``exact`` is false for may rarely be mistaken for another."""

    keys: np.ndarray
    counts: np.ndarray
    exact: bool = True


class Totals(NamedTuple):
    """Totals of a tally's keys, and over the whole corpus: the sum of counts and the number of keys counted."""

    counts: np.ndarray
    sum: int
    distinct: int


def deal(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(block, doc_id, text) of ``documents``, and the number of blocks."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    # Texts without an id are dealt by their words, so that they don't all meet in one block.
    dealt_by = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
    return texts.select(F.pmod(dealt_by, F.lit(blocks)).alias("block"), "doc_id", "text"), blocks


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal key ranges begins in sorted ``keys``, and the end."""
    starts = np.array([(k << 64) // ranges for k in range(ranges)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, starts), len(keys))


def count_keys(
    dealt: DataFrame,
    blocks: int,
    tally: Callable[[pa.Table], list[Tally]],
    reply: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Totals over all blocks of the tallies that ``tally`` makes of each block, for ``known_totals``.

    Instead of a key's total, blocks are told what ``reply`` makes of it: a
    function of distinct keys, their totals, and the key (its place) and the
    block of each count sent.
    """
    ranges = -(-blocks // BLOCKS_PER_RANGE)
    shift = np.uint64(33 - min(ranges.bit_length(), 33))

    def send(table: pa.Table) -> pa.Table:
        rows = []
        for number, own in enumerate(tally(table)):
            cuts = _cuts(own.keys, ranges)
            # Within a range, the bits below its leading ones tell keys apart well enough, in half the space.
            keys = own.keys if own.exact else (own.keys >> shift).astype("<u4")
            counts = own.counts.astype("<u4")
            for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
                rows.append((number * ranges + part, own.exact, keys[low:high].tobytes(), counts[low:high].tobytes()))
        part, exact, keys, counts = zip(*rows)
        block = np.full(len(rows), table["block"][0].as_py())
        columns = [pa.array(block), pa.array(part, pa.int32()), pa.array(exact), pa.array(keys), pa.array(counts)]
        return pa.Table.from_arrays(columns, names=["block", "part", "exact", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        kind = "<u8" if table["exact"][0].as_py() else "<u4"
        sent = [np.frombuffer(keys.as_buffer(), dtype=kind) for keys in table["keys"]]
        counts = np.concatenate([np.frombuffer(value.as_buffer(), dtype="<u4") for value in table["counts"]])
        distinct, place = np.unique(np.concatenate(sent), return_inverse=True)
        sums = np.bincount(place, counts, minlength=len(distinct)).astype("<i8")
        sizes = [len(keys) for keys in sent]
        answers = sums
        if reply:
            answers = reply(distinct, sums, place, np.repeat(table["block"].to_numpy(), sizes)).astype("<i8")
        told = np.split(answers[place], np.cumsum(sizes)[:-1])
        rows = len(sent)
        columns = [
            table["block"],
            table["part"],
            pa.array([own.tobytes() for own in told], pa.binary()),
            pa.array(np.full(rows, int(counts.sum(dtype=np.int64)))),
            pa.array(np.full(rows, int((sums > 0).sum()))),
        ]
        return pa.Table.from_arrays(columns, names=["block", "part", "totals", "sum", "distinct"])

    listed = dealt.groupBy("block").applyInArrow(send, "block long, part int, exact boolean, keys binary, counts binary")
    return listed.groupBy("part").applyInArrow(add_up, "block long, part int, totals binary, sum long, distinct long")


def known_totals(replies: pa.Table, tallies: int) -> list[Totals]:
    """One block's totals, tally by tally, from its rows of ``count_keys``."""
    replies = replies.sort_by("part")
    ranges = len(replies) // tallies
    found = []
    for k in range(tallies):
        own = replies.slice(k * ranges, ranges)
        counts = [np.frombuffer(value.as_buffer(), dtype="<i8") for value in own["totals"]]
        found.append(Totals(np.concatenate(counts), sum(own["sum"].to_pylist()), sum(own["distinct"].to_pylist())))
    return found
