"""Best-fit packing of documents into training sequences of a fixed token length.

The plan is made over the histogram of lengths, which has at most as many
entries as a sequence has tokens, however many documents there are. Documents
then take the planned slots by their rank within their length.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.storage import saved
from caseflow.llm.tokens import encoder
from caseflow.llm.words import chunks, text_buffers

#: Token that ends each document.
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096

_PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


class Slots(NamedTuple):
    """Runs of equal slots: pieces of ``length`` ranked from ``first_rank`` on fill sequences from ``sequence``
    on, ``each`` to a sequence, the first at ``offset``."""

    length: np.ndarray
    first_rank: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray


def plan_slots(counts: dict[int, int], capacity: int) -> tuple[Slots, int]:
    """Best-fit-decreasing over a length histogram: the slots, and the number of sequences used.

    Sequences with equal free room are handled together, so the work depends on
    the number of distinct lengths and not on the number of pieces.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    used = 0

    def put(room: int, first: int, number: int) -> None:
        if room not in free:
            free[room] = []
            bisect.insort(rooms, room)
        free[room].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first = capacity, used
                number = -(-left // (capacity // length))
                used += number
            each = min(room // length, left)
            full = min(number, left // each)
            runs.append((length, rank, first, each, capacity - room))
            if full < number:
                put(room, first + full, number - full)
            if room > each * length:
                put(room - each * length, first, full)
            rank, left = rank + full * each, left - full * each
    columns = np.array(runs, dtype=np.int64).reshape(-1, 5).T
    return Slots(*columns), used


def _cut(capacity: int, vocabulary: str):
    """Task function: documents to token pieces, each with its place among the task's pieces of its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            data, bounds = text_buffers(batch.column(1))
            for first, last in chunks(bounds):
                raw = data[int(bounds[first]) : int(bounds[last])].tobytes()
                cuts = (bounds[first : last + 1] - bounds[first]).tolist()
                rows = []
                for k, ids in enumerate(encode([raw[a:b] for a, b in zip(cuts, cuts[1:])])):
                    ids += end
                    for at in range(0, len(ids), 4 * capacity):
                        rows.append((first + k, at // (4 * capacity), at // 4, ids[at : at + 4 * capacity]))
                lengths = np.array([len(row[3]) // 4 for row in rows])
                nth = np.empty(len(rows), dtype=np.int64)
                for k, length in enumerate(lengths.tolist()):
                    nth[k] = seen[length]
                    seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([row[0] for row in rows])),
                        pa.array([row[1] for row in rows], pa.int32()),
                        pa.array([row[2] for row in rows], pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([row[3] for row in rows], pa.binary()),
                        pa.array(np.full(len(rows), part), pa.int32()),
                        pa.array(nth),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids", "part", "nth"],
                )

    return run


def _place(slots: Slots):
    """Column function: length and rank of pieces to sequence id and offset."""
    order = np.lexsort((slots.first_rank, slots.length))
    length, first_rank, sequence, each, offset = (column[order] for column in slots)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sizes, wanted = lengths.to_numpy(), ranks.to_numpy()
        at = np.empty(len(sizes), dtype=np.int64)
        for size in np.unique(sizes):
            mine = sizes == size
            low, high = np.searchsorted(length, [size, size + 1])
            at[mine] = low + np.searchsorted(first_rank[low:high], wanted[mine], side="right") - 1
        within = wanted - first_rank[at]
        return pd.DataFrame({"sequence_id": sequence[at] + within // each[at], "offset": offset[at] + within % each[at] * sizes})

    return place


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a ``tokenizers`` file that every executor can
    read; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. Each document
    is its token ids and an end token. A longer document is cut into pieces of
    ``capacity`` tokens and a rest; nothing else is cut.

    Returns one row per piece: doc_id, piece (from 0), start (tokens before
    it), length, ids_crc32, ids (little-endian unsigned 32-bit), sequence_id and
    offset (place in the sequence, without gaps). Null and empty texts are one
    end token. Repeated rows are packed as often as they occur. Other columns
    are ignored. No documents give no rows.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    cut = texts.mapInArrow(_cut(capacity, vocabulary), _PIECES)
    pieces = saved(cut.withColumn("ids_crc32", F.crc32("ids")), "pieces")

    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, _ = plan_slots(histogram, capacity)

    place = _place(slots)(F.col("length"), F.col("base") + F.col("nth"))
    placed = pieces.join(bases, ["length", "part"]).withColumn("slot", place)
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids", "slot.sequence_id", "slot.offset"
    )
