"""Text scores by a word n-gram model as a weighted backoff automaton.

The automaton has a root and a state for each word. Arcs lead from a state by
the words seen after it in training; every other word takes the state's failure
arc to the root, which has an arc for each word. All weights are smoothed
probabilities, so those that leave a state add up to one. A text is read once
from left to right: its score is the sum of the arcs' log10 weights.

The counts behind the weights cover the whole training corpus. Each block of
texts gets those of the arcs that its own texts can take.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from caseflow.llm.census import Tally, count_keys, deal, known_totals
from caseflow.llm.words import mix, split_words

#: Weight of the root's distribution in a state, as a number of observations.
BACKOFF = 50.0

_START, _END = np.uint64(1), np.uint64(2)

_RESULT = (
    "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a block's texts (their words, then an end), the token before each, and the text of each."""
    column = table["text"].combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    tokens, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for words in split_words(column):
        own = np.full(len(words.hashes) + words.n_rows, _END)
        own[np.arange(len(words.hashes)) + words.row] = words.hashes
        tokens.append(own)
        rows.append(words.first_row + np.repeat(np.arange(words.n_rows), np.diff(words.bounds()) + 1))
    token, row = np.concatenate(tokens), np.concatenate(rows)
    before = np.append(_START, token[:-1])
    before[before == _END] = _START
    return token, before, row


def _pairs(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + token)


def score_texts(documents: DataFrame, training: Column, backoff: float = BACKOFF) -> DataFrame:
    """Log10 probabilities of ``documents`` (doc_id, text), learned from the rows for which ``training`` holds.

    Words are lower-cased and separated by ASCII white space; each text ends
    with an end token. Returns doc_id, training, n_tokens, n_known (tokens seen
    in training), train_tokens (all training tokens), base_score (of smoothed
    single tokens) and score (of the automaton). Null and empty texts are one
    end token. Repeated rows are all learned from and returned; other columns
    are ignored. Without training rows every token is unknown.
    """
    dealt, blocks = deal(documents)
    dealt = dealt.withColumn("training", training)

    def tally(table: pa.Table) -> list[Tally]:
        token, before, row = _tokens(table)
        learned = np.asarray(table["training"].combine_chunks().fill_null(False))[row]
        found = []
        for keys, exact in ((np.append(token, _START), True), (_pairs(before, token), False)):
            distinct, place = np.unique(keys, return_inverse=True)
            found.append(Tally(distinct, np.bincount(place[: len(token)], learned, minlength=len(distinct)), exact))
        return found

    def score(texts: pa.Table, replies: pa.Table) -> pa.Table:
        token, before, row = _tokens(texts)
        single, pair = known_totals(replies, 2)
        names, place = np.unique(np.append(token, _START), return_inverse=True)
        place = place[: len(token)]
        seen = single.counts[place].astype(float)
        root = np.log10((seen + 0.5) / (single.sum + 0.5 * (single.distinct + 1)))
        ends = single.counts[np.searchsorted(names, _END)]
        state = np.where(before == _START, ends, single.counts[np.searchsorted(names, before)]).astype(float)
        _, place = np.unique(_pairs(before, token), return_inverse=True)
        together = pair.counts[place].astype(float)
        arc = np.where(together > 0, np.log10(together + backoff * 10**root), np.log10(backoff) + root)
        weight = arc - np.log10(state + backoff)
        add = lambda values: np.bincount(row, values, minlength=len(texts))
        columns = {
            "doc_id": texts["doc_id"],
            "training": texts["training"],
            "n_tokens": pa.array(np.bincount(row, minlength=len(texts))),
            "n_known": pa.array(add(seen > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(texts), single.sum)),
            "base_score": pa.array(add(root)),
            "score": pa.array(add(weight)),
        }
        return pa.Table.from_pydict(columns)

    totals = count_keys(dealt, blocks, tally)
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, _RESULT)
