"""Benchmark items found in training documents.

The benchmark items are an inverted index with BM25 weights; every passage of
every document is a query. Items are grouped into blocks with the highest weight
each word has in a block (block-max WAND): a passage's words bound its score in a
block, and only blocks that can reach the threshold are scored item by item.
Items above it are verified by how much of their question and answer the passage
holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.storage import saved
from caseflow.llm.words import PUNCTUATION, Words, hash_words, mix, split_words

#: Items per index. A larger benchmark is handled index by index, so an index always fits a task.
INDEX_ITEMS = 20_000
#: Share of an item's own highest possible score that a passage must reach.
SCORE = 0.5
#: Shares of the question's runs of three words and of the answer's words that a passage must hold.
OVERLAP = 0.5

#: Words of the items that share the shortest passages. Longer items have passages of their own, by powers of two.
SHORT_ITEM = 512

_FOUND = "doc_id long, item_id long, passage long, score double, question_overlap double, answer_overlap double"


class Postings(NamedTuple):
    """Weights by word: those of word ``k`` are ``target[starts[k]:starts[k + 1]]`` and ``weight`` likewise."""

    starts: np.ndarray
    target: np.ndarray
    weight: np.ndarray

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each posting of each of ``words``: position in ``words``, target, weight."""
        sizes = self.starts[words + 1] - self.starts[words]
        at = np.repeat(np.arange(len(words)), sizes)
        offset = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        index = self.starts[words][at] + offset
        return at, self.target[index], self.weight[index]


def _postings(word: np.ndarray, target: np.ndarray, weight: np.ndarray, words: int) -> Postings:
    order = np.lexsort((target, word))
    return Postings(np.searchsorted(word[order], np.arange(words + 1)), target[order], weight[order])


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct runs of ``size`` words."""
    value = np.zeros(max(len(hashes) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        value = mix(value * np.uint64(31) + hashes[k : k + len(value)])
    return np.unique(value)


class Statistics(NamedTuple):
    """All items, whichever index they are in: the words of each, sorted words (hashes) and how many items hold them."""

    sizes: np.ndarray
    words: np.ndarray
    holding: np.ndarray


def _passage_lengths(sizes: np.ndarray, all_sizes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Half a passage's words, at least those of the longest item it is for, and which of the items (a mask) that are."""
    lengths, low, high = [], -1, SHORT_ITEM
    while low < sizes.max(initial=0):
        own = (sizes > low) & (sizes <= high)
        if own.any():
            longest = all_sizes[(all_sizes > low) & (all_sizes <= high)].max()
            lengths.append((max(int(longest), 32), own))
        low, high = high, 2 * high
    return lengths


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words and distinct words of each item, in the same part."""
    for batch in batches:
        texts = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
        found = [np.concatenate([hash_words(text, PUNCTUATION) for text in pair]) for pair in texts]
        words = pa.array([np.unique(own).view(np.int64) for own in found], pa.list_(pa.int64()))
        sizes = pa.array([len(own) for own in found], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, words], names=["part", "size", "words"])


class ItemIndex:
    """BM25 index of benchmark items (item_id, question, answer).

    Weights are divided by the item's score against itself, so that 1 is the
    score of a passage that holds all of an item's words. How rare a word is and
    how long an item are judged by ``statistics``, so that scores don't depend on
    which items share an index.
    """

    def __init__(
        self,
        items: list[tuple[int, str, str]],
        statistics: Statistics,
        score: float = SCORE,
        k1: float = 1.2,
        b: float = 0.75,
    ):
        self.ids = np.array([item[0] for item in items], dtype=np.int64)
        questions = [hash_words(item[1] or "", PUNCTUATION) for item in items]
        answers = [hash_words(item[2] or "", PUNCTUATION) for item in items]
        self.sizes = [min(3, len(words)) for words in questions]
        self.questions = [_runs(words, size) if size else words for words, size in zip(questions, self.sizes)]
        self.answers = [np.unique(words) for words in answers]
        texts = [np.concatenate(pair) for pair in zip(questions, answers)]
        sizes = np.array([len(text) for text in texts], dtype=float)
        self.lengths = _passage_lengths(sizes.astype(int), statistics.sizes)
        item = np.repeat(np.arange(len(items)), sizes.astype(int))
        self.vocabulary, word = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts]), return_inverse=True)
        pairs, counts = np.unique(np.stack([word, item]), axis=1, return_counts=True)
        word, item = pairs
        holding = statistics.holding[np.searchsorted(statistics.words, self.vocabulary)]
        rarity = np.log1p((len(statistics.sizes) - holding + 0.5) / (holding + 0.5))
        length = k1 * (1 - b + b * sizes / max(statistics.sizes.mean() if len(sizes) else 1, 1))
        weight = rarity[word] * counts * (k1 + 1) / (counts + length[item])
        weight /= np.bincount(item, weight, minlength=len(items))[item]
        self.items = _postings(word, item, weight, len(self.vocabulary))

        # Words in most items add little to any; what they can add at most lowers the bar instead of being looked up.
        self.block = max(4, -(-len(items) // 256))
        by_holding = np.argsort(-holding, kind="stable")
        common, added = np.zeros(len(self.vocabulary), dtype=bool), np.zeros(len(items))
        for k in by_holding.tolist():
            low, high = self.items.starts[k], self.items.starts[k + 1]
            more = added.copy()
            more[self.items.target[low:high]] += self.items.weight[low:high]
            if more.max(initial=0) > score / 2:
                break
            common[k], added = True, more
        self.bar = score - added.max(initial=0)
        blocks, at = np.unique(np.stack([word, item // self.block]), axis=1, return_inverse=True)
        highest = np.zeros(blocks.shape[1])
        np.maximum.at(highest, at.ravel(), weight)
        rare = ~common[blocks[0]]
        self.blocks = _postings(blocks[0][rare], blocks[1][rare], highest[rare], len(self.vocabulary))
        self.n_blocks = -(-len(items) // self.block)
        self.rare = ~common
        self.score = score
        self.slots = np.full(1 << 20, -1, dtype=np.int32)
        self.slots[(self.vocabulary & np.uint64((1 << 20) - 1)).astype(np.int64)] = 0

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of indexed words in ``hashes``, and their numbers."""
        maybe = np.flatnonzero(self.slots[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] == 0)
        number = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes[maybe]
        return maybe[known], number[known]


def _retrieve(
    words: Words, index: ItemIndex, half: int, wanted_items: np.ndarray
) -> Iterator[tuple[int, int, int, float, float, float]]:
    """Verified ones of ``wanted_items`` (a mask): row, item, passage, score, and overlaps.

    Passages are two successive halves of a text.
    """
    if not len(words.hashes) or not len(index.vocabulary):
        return
    bounds = words.bounds()
    sizes = np.diff(bounds)
    halves = np.maximum(-(-sizes // half), 0)
    first_half = np.cumsum(halves) - halves
    at, number = index.look_up(words.hashes)
    rows = words.row[at]
    part = first_half[rows] + (at - bounds[rows]) // half
    rare = index.rare[number]
    where, block, highest = index.blocks.of(number[rare])
    n_parts = int(halves.sum())
    bound = np.bincount(part[rare][where] * index.n_blocks + block, highest, minlength=n_parts * index.n_blocks)
    bound = bound.reshape(n_parts, index.n_blocks)
    last_half = np.zeros(n_parts, dtype=bool)
    last_half[(first_half + halves - 1)[halves > 0]] = True
    after = np.vstack([bound[1:], np.zeros((1, index.n_blocks))])
    after[last_half] = 0
    passages, blocks = np.nonzero(bound + after >= index.bar)
    part_row = np.repeat(np.arange(words.n_rows), halves)
    for passage in np.unique(passages).tolist():
        wanted = blocks[passages == passage]
        low, high = np.searchsorted(part, [passage, passage + (1 if last_half[passage] else 2)])
        at_word, item, weight = index.items.of(np.unique(number[low:high]))
        inside = np.isin(item // index.block, wanted)
        scores = np.bincount(item[inside], weight[inside], minlength=len(index.ids))
        row = int(part_row[passage])
        start = int(bounds[row]) + (passage - int(first_half[row])) * half
        text = words.hashes[start : min(start + 2 * half, int(bounds[row + 1]))]
        for k in np.flatnonzero((scores >= index.score) & wanted_items).tolist():
            question, answer = index.questions[k], index.answers[k]
            held = np.isin(question, _runs(text, index.sizes[k])).mean() if len(question) else 1.0
            answered = np.isin(answer, text).mean() if len(answer) else 1.0
            yield row, k, passage - int(first_half[row]), float(scores[k]), float(held), float(answered)


def _search(items: list[tuple[int, str, str]], statistics: Statistics, score: float, overlap: float):
    """Task function: items held by each document, passage by passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, statistics, score)
        for batch in batches:
            for words in split_words(batch.column(1), PUNCTUATION, limit=1 << 19):
                hits = (hit for length in index.lengths for hit in _retrieve(words, index, *length))
                found = [hit for hit in hits if min(hit[4:]) >= overlap]
                if found:
                    rows, numbers, *rest = zip(*found)
                    ids = batch.column(0).take(pa.array([words.first_row + row for row in rows]))
                    columns = [ids, pa.array(index.ids[list(numbers)]), *map(pa.array, rest)]
                    yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in _FOUND.split(", ")])

    return run


def find_items(documents: DataFrame, items: DataFrame, score: float = SCORE, overlap: float = OVERLAP) -> DataFrame:
    """Benchmark items (item_id, question, answer) that documents (doc_id, text) hold.

    Returns doc_id, item_id and, for the best passage: passage (its number),
    score (1: all words of the item), question_overlap and answer_overlap. A
    passage has at least twice as many words as the item and starts half-way
    through the one before; items of up to ``SHORT_ITEM`` words share passages, and
    so do longer ones of about one length. Items without words, null texts and
    empty texts match nothing; an item without an answer is verified by its
    question alone, and the other way round. Repeated rows and other columns
    make no difference.
    """
    own = items.select(
        F.col("item_id").cast("long").alias("item_id"),
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("question", "answer")),
    ).where(F.col("item_id").isNotNull() & (F.concat("question", "answer").rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]")))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    groups = max(1, -(-own.count() // INDEX_ITEMS))
    part = F.pmod(F.xxhash64("item_id", "question"), F.lit(groups)).alias("part")
    own = own.distinct().select("*", part)
    words = saved(own.select("part", "question", "answer").mapInArrow(_item_words, "part long, size long, words array<long>"), "item-words")
    sizes = words.select("size").toArrow()["size"].to_numpy()
    held = words.select("part", F.explode("words").alias("word"))
    holding = held.groupBy("word").agg(F.count("*").alias("holding"), F.collect_set("part").alias("parts"))
    found = []
    for k in range(groups):
        listed = [tuple(row) for row in own.where(F.col("part") == k).drop("part").orderBy("item_id", "question", "answer").collect()]
        if listed:
            mine = holding.where(F.array_contains("parts", F.lit(k).cast("long"))).select("word", "holding").toArrow()
            names = mine["word"].to_numpy().view(np.uint64)
            order = np.argsort(names)
            statistics = Statistics(sizes, names[order], mine["holding"].to_numpy()[order])
            found.append(texts.mapInArrow(_search(listed, statistics, score, overlap), _FOUND))
    if not found:
        return texts.sparkSession.createDataFrame([], _FOUND)
    hit = F.struct("passage", "score", "question_overlap", "answer_overlap")
    best = F.max_by(hit, F.struct("score", -F.col("passage"))).alias("best")
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items given as one text: the last sentence is the answer, what stands before it the question."""
    text = F.trim(F.coalesce(F.col("text"), F.lit("")))
    answer = F.regexp_extract(text, r"(?s)^.*[.?!:]\s+(\S.*)$", 1)
    question = F.substr(text, F.lit(1), F.char_length(text) - F.char_length(answer))
    return benchmark.select("item_id", question.alias("question"), answer.alias("answer"))
