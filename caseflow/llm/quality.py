"""Document quality by weak supervision.

Several rules vote for good or for junk, or abstain. Expectation-maximisation
estimates how often each rule is right, without labels, from how the votes of
all documents agree. A document's quality is the posterior probability of good
given its votes, instead of passing every rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.storage import saved
from caseflow.llm.words import Words, span_hashes, split_words, windows

_SYMBOLS = np.zeros(256, dtype=np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1
_STOPS = np.zeros(256, dtype=bool)
_STOPS[list(b".!?")] = True

_MEASURES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long, n_stops long"
)


def _earlier_equal(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs in its row before, and whether it occurs there twice or more."""
    order = np.lexsort((np.arange(len(rows)), hashes, rows))
    same = np.zeros(len(rows) + 1, dtype=bool)
    same[1:-1] = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    before, repeated = np.empty(len(rows), dtype=bool), np.empty(len(rows), dtype=bool)
    before[order] = same[:-1]
    repeated[order] = same[:-1] | same[1:]
    return before, repeated


def _measure_rows(words: Words) -> dict[str, np.ndarray]:
    count = lambda rows, weights=None: np.bincount(rows, weights, minlength=words.n_rows).astype(np.int64)
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[words.data])])

    bounds = np.union1d(np.flatnonzero(words.data == 10) + 1, words.row_starts)
    ends = bounds[1:] - (words.data[bounds[1:] - 1] == 10) if len(bounds) > 1 else bounds[:0]
    starts = bounds[: len(ends)]
    worded = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends = starts[worded], ends[worded]
    line_rows = np.searchsorted(words.row_starts[1:], starts, side="right")
    before, _ = _earlier_equal(line_rows, span_hashes(words.data, starts, ends))

    covered = np.zeros(len(words.hashes), dtype=bool)
    if len(words.hashes) >= 3:
        hashes, rows = windows(words, 3)
        at = np.flatnonzero(words.row[:-2] == words.row[2:])
        _, repeated = _earlier_equal(rows, hashes)
        for k in range(3):
            covered[at[repeated] + k] = True
    return {
        "n_words": count(words.row),
        "word_chars": count(words.row, characters[words.end] - characters[words.start]),
        "n_symbols": symbols[words.row_starts[1:]] - symbols[words.row_starts[:-1]],
        "n_lines": count(line_rows),
        "n_dup_lines": count(line_rows[before]),
        "n_repeat_words": count(words.row[covered]),
        "n_stops": count(words.row[_STOPS[words.data[words.end - 1]]]),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column(1), lower=False):
            ids = batch.column(0).slice(words.first_row, words.n_rows)
            columns = {name: pa.array(values, pa.int64()) for name, values in _measure_rows(words).items()}
            yield pa.RecordBatch.from_pydict({"doc_id": ids} | columns)


def measure(documents: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols, lines and repeats of each whole text."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_measure, _MEASURES)


#: Chances of a vote to abstain, for junk and for good, in junk and in good documents, as believed beforehand.
BELIEF = np.array([[0.55, 0.30, 0.15], [0.38, 0.02, 0.60]])
#: Weight of that belief, as a share of all documents.
BELIEF_WEIGHT = 0.1


def votes() -> list[Column]:
    """One vote per rule: 2 for good, 1 for junk, 0 to abstain. Most rules only know junk when they see it."""

    def vote(junk: Column, good: Column | None = None) -> Column:
        chosen = F.when(junk, 1)
        return (chosen if good is None else chosen.when(good, 2)).otherwise(0)

    words = F.greatest("n_words", F.lit(1))
    mean, symbols = F.col("word_chars") / words, F.col("n_symbols") / F.greatest("word_chars", F.lit(1))
    lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    repeats, stops = F.col("n_repeat_words") / words, F.col("n_stops") / words
    prose = (stops >= 0.02) & (stops <= 0.4) & (repeats < 0.1) & (symbols < 0.005) & (mean >= 3) & (mean <= 10)
    return [
        vote(F.col("n_words") < 20),
        vote((mean < 2) | (mean > 12)),
        vote(symbols > 0.03),
        vote(lines > 0.3),
        vote(repeats > 0.3),
        vote(stops < 0.005, prose),
    ]


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of good for each vote pattern, by expectation-maximisation over their counts.

    Rules are taken as independent given the class. The belief beforehand settles
    which class is which, and what a rule that hardly ever votes is worth.
    """
    counts = counts.astype(float)
    prior, total, rules = 0.8, counts.sum(), patterns.shape[1]
    chance = np.repeat(BELIEF[:, None], rules, axis=1)
    good = np.zeros(len(counts))
    for _ in range(rounds):
        likely = np.log(chance)[:, np.arange(rules), patterns].sum(axis=2)
        odds = likely[0] + np.log(1 - prior) - likely[1] - np.log(prior)
        good_before, good = good, 1 / (1 + np.exp(odds))
        if np.abs(good - good_before).max(initial=0) < 1e-9:
            break
        for k, weight in enumerate((counts * (1 - good), counts * good)):
            for value in range(3):
                chance[k, :, value] = ((patterns == value) * weight[:, None]).sum(axis=0)
            chance[k] += BELIEF_WEIGHT * total * BELIEF[k]
            chance[k] /= chance[k].sum(axis=1, keepdims=True)
        prior = ((counts * good).sum() + BELIEF_WEIGHT * total * 0.8) / (total * (1 + BELIEF_WEIGHT))
    return good


def judge(documents: DataFrame) -> DataFrame:
    """Quality of each document (doc_id, text).

    Returns the counts of ``measure`` and ``quality``, the posterior probability
    of good. Only the table of vote patterns, of at most 3 ** 6 rows, reaches
    the driver. Null and empty texts have counts of 0 and the probability that
    their votes give. Repeated rows are all returned and counted; other columns
    are ignored; no documents give no rows.
    """
    rules = votes()
    code = sum(vote * 3**k for k, vote in enumerate(rules)).cast("int")
    measured = saved(measure(documents).withColumn("votes", code), "measures")
    table = measured.groupBy("votes").count().collect()
    codes = np.array([row["votes"] for row in table], dtype=np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(rules)) % 3
    good = fit_accuracies(patterns, np.array([row["count"] for row in table]))
    posterior = np.zeros(3 ** len(rules))
    posterior[codes] = good
    return measured.withColumn("quality", F.element_at(F.lit(posterior.tolist()), F.col("votes") + 1)).drop("votes")
