"""Toxicity scores by weak supervision.

Voters mark texts as toxic or abstain: word lists, a pattern of insulting
address, and word beginnings that the labelled texts show to be telling. A
generative label model estimates how accurate the voters are and how much they
repeat one another, which gives each training text a probability of being toxic.
A linear classifier learned from these probabilities then scores every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import PUNCTUATION, Words, hash_words, span_hasher, split_words

#: Labelled texts of each class that the model is fitted on, at most.
SAMPLE = 4_000
#: Voters found in the labelled texts, and features of the classifier, at most.
VOTERS = 400
FEATURES = 20_000
#: Correlation among toxic texts from which on a voter repeats another; voters that just fit the same language have less.
REPEATS = 0.5
#: Strength of the classifier's pull towards zero, and its gradient steps.
PENALTY = 1e-4
STEPS = 400
#: Lengths in bytes of the word beginnings looked at, beside whole words.
STEMS = (4, 5, 6, 8)

#: Words that voters look for, by list.
WORD_LISTS = {
    "insults": "idiot idiots moron morons stupid dumb fool fools loser losers clown clowns jerk imbecile",
    "contempt": "pathetic worthless disgusting trash scum garbage vermin filth",
    "abuse": "bastard bitch asshole whore slut fuck fucking",
    "german": "trottel dummkopf arschloch abschaum versager idiotin drecksau",
    "french": "imbécile connard connasse salaud ordure crétin débile",
    "spanish": "idiota estúpido estúpida imbécil asqueroso basura gilipollas",
}
#: Words that turn an insult after them into an address.
ADDRESS = "you your such a an total complete"

_ADDRESSED = np.uint64(1)


class Model(NamedTuple):
    """Weights of features (sorted hashes) and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of all words: their rows and hashes, kind by kind."""
    yield words.row, words.hashes
    hashes = span_hasher(words.data)
    for length in STEMS:
        longer = words.end - words.start > length
        start = words.start[longer]
        yield words.row[longer], hashes(start, start + length) ^ np.uint64(length << 32)
    lists = hash_words(" ".join(WORD_LISTS.values()), PUNCTUATION)
    hits = np.flatnonzero(np.isin(words.hashes[1:], lists))
    hits = hits[np.isin(words.hashes[hits], hash_words(ADDRESS, PUNCTUATION)) & (words.row[hits] == words.row[hits + 1])]
    yield words.row[hits], np.full(len(hits), _ADDRESSED)


def _distinct_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct features of each text, chunk by chunk: the chunk's first text, features sorted by text, and their bounds."""
    for words in split_words(texts, PUNCTUATION):
        rows, hashes = (np.concatenate(part) for part in zip(*_features(words)))
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        rows, hashes = rows[new], hashes[new]
        yield words.first_row, hashes, np.searchsorted(rows, np.arange(words.n_rows + 1))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts that hold each feature."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, hashes, cuts in _distinct_features(batch.column(0)):
            own = np.repeat(toxic[first : first + len(cuts) - 1], np.diff(cuts))
            names, at = np.unique(hashes, return_inverse=True)
            found = np.bincount(at, own, len(names)).astype(np.int64)
            others = np.bincount(at, minlength=len(names)) - found
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (names.view(np.int64), found, others))), names=["feature", "toxic", "others"])


def _list_features(known: np.ndarray):
    """Task function: which of the sorted features ``known`` each text holds, as their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, cuts in _distinct_features(batch.column(0)):
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0)).astype("<u4")
                held = known[at] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
                listed = [at[a:b][held[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])]
                toxic = batch.column(1).slice(first, len(listed))
                yield pa.RecordBatch.from_arrays([toxic, pa.array(listed, pa.binary())], names=["toxic", "features"])

    return run


def label_model(
    votes: np.ndarray, weights: np.ndarray, believed: np.ndarray, share: float, rounds: int = 50
) -> np.ndarray:
    """Probability of toxic for each row of ``votes`` (0/1 per voter), by expectation-maximisation.

    The model has each voter's accuracy, the probability that a text it marks is
    toxic, starting at ``believed``, and the correlations of voters among toxic
    texts: one that repeats others shares its say with them. Texts that nobody
    marks hold what is left of ``share``, the share of toxic texts.
    """
    logit = lambda p: np.log(p / (1 - p))
    votes = votes.astype(float)
    marked, total = votes.any(axis=1), weights.sum()
    marks, belief = weights @ votes, 10 * weights.min()
    toxic, prior = np.where(marked, 0.9, 0.0), logit(np.clip(share, 1e-4, 0.9))
    for _ in range(rounds):
        mass = weights * toxic
        accuracy = np.clip((mass @ votes + belief * believed) / (marks + belief), 0.01, 0.99)
        centred = (votes - mass @ votes / mass.sum()) * np.sqrt(mass)[:, None]
        spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
        together = centred.T @ centred / np.outer(spread, spread)
        np.fill_diagonal(together, 1)
        say = 1 / np.where(together > REPEATS, together, 0).sum(axis=0)
        odds = prior + votes @ (say * (logit(accuracy) - prior))
        rest = np.clip((share * total - mass[marked].sum()) / max(weights[~marked].sum(), 1), 1e-3, share)
        before, toxic = toxic, np.where(marked, 1 / (1 + np.exp(-odds)), rest)
        if np.abs(toxic - before).max() < 1e-6:
            break
    return toxic


def _regress(target: np.ndarray, weights: np.ndarray, row: np.ndarray, feature: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights of 0/1 features and the constant that best predict the probabilities ``target``.

    Accelerated gradient steps, each feature's as long as its curvature allows.
    """
    weights = weights / weights.sum()
    per_row = np.bincount(row, minlength=len(target)) + 1
    curve = np.bincount(feature, (weights * per_row)[row], minlength=size) / 4 + PENALTY
    curve_bias = (weights * per_row).sum() / 4
    weight, seen, bias, seen_bias = np.zeros(size), np.zeros(size), -2.0, -2.0
    for step in range(STEPS):
        odds = seen_bias + np.bincount(row, seen[feature], minlength=len(target))
        error = weights * (1 / (1 + np.exp(-odds)) - target)
        new = seen - (np.bincount(feature, error[row], minlength=size) + PENALTY * seen) / curve
        new_bias = seen_bias - error.sum() / curve_bias
        speed = step / (step + 3)
        seen, seen_bias = new + speed * (new - weight), new_bias + speed * (new_bias - bias)
        weight, bias = new, new_bias
    return weight, float(bias)


def fit(labels: np.ndarray, features: list[np.ndarray], weights: np.ndarray) -> Model:
    """Model from labelled texts: 0/1 labels, each text's distinct features, and how many texts each stands for."""
    if not len(labels) or not labels.any():
        return Model(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    rows = np.repeat(np.arange(len(features)), [len(own) for own in features])
    names, column, holding = np.unique(np.concatenate(features), return_inverse=True, return_counts=True)
    toxic = np.bincount(column, (labels * weights)[rows], minlength=len(names))
    total = np.bincount(column, weights[rows], minlength=len(names))
    share = float((labels * weights).sum() / weights.sum())

    # Voters: listed words, and features that hardly occur but in toxic texts; the most frequent first.
    listed = np.isin(names, np.append(hash_words(" ".join(WORD_LISTS.values()), PUNCTUATION), _ADDRESSED))
    telling = (toxic / (total + 2 * weights.min()) > 0.75) & (holding >= 4)
    order = np.argsort(-(holding * telling + (listed << 40)), kind="stable")[:VOTERS]
    voters = order[(listed | telling)[order]]
    place = np.full(len(names), -1)
    place[voters] = np.arange(len(voters))
    votes = np.zeros((len(features), len(voters)), dtype=np.int8)
    voting = place[column] >= 0
    votes[rows[voting], place[column[voting]]] = 1
    believed = np.where(telling, toxic / (total + 2 * weights.min()), 0.8)[voters]
    target = label_model(votes, weights, believed, share) if len(voters) else labels.astype(float)

    # The classifier: logistic regression on features that occur in toxic texts more often than chance explains.
    belief = np.bincount(column, (target * weights)[rows], minlength=len(names))
    share = float(np.clip((target * weights).sum() / weights.sum(), 1e-4, 0.9))
    surplus = (belief - share * total) / np.sqrt(share * total + weights.min())
    chosen = np.argsort(-surplus, kind="stable")[:FEATURES]
    chosen = chosen[(surplus[chosen] > 3) & (holding[chosen] >= 3)]
    place[:] = -1
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    weight, bias = _regress(target, weights, rows[used], place[column[used]], len(chosen))
    by_name = np.argsort(names[chosen])
    return Model(names[chosen][by_name], weight[by_name], float(bias))


def scorer(model: Model) -> Callable[[Column | str], Column]:
    """Function from a text column to the probability that its texts are toxic.

    Null and empty texts get the probability of a text without known features.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        mask = np.uint64((1 << 22) - 1)
        slots = np.zeros(1 << 22, dtype=bool)
        slots[(model.features & mask).astype(np.int64)] = True
        odds = np.full(len(texts), model.bias)
        for words in split_words(texts, PUNCTUATION):
            for rows, hashes in _features(words):
                maybe = slots[(hashes & mask).astype(np.int64)]
                rows, hashes = rows[maybe], hashes[maybe]
                at = np.searchsorted(model.features, hashes)
                at[at == len(model.features)] = 0
                known = model.features[at] == hashes if len(at) else np.zeros(0, bool)
                pairs = np.unique(rows[known] * len(model.features) + at[known])
                row, feature = np.divmod(pairs, max(len(model.features), 1))
                np.add.at(odds, row + words.first_row, model.weights[feature])
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return score


def learn(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> Model:
    """Model from ``labels`` (doc_id, toxic) of ``documents`` (doc_id, text).

    Of each class, up to ``SAMPLE`` texts chosen by hashed id are read. ``usable``
    says which rows of ``labels`` may be learned from. Rows without a label don't
    count; without any toxic text, all texts score low.
    """
    own = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    own = own if usable is None else own.where(usable)
    own = own.select("doc_id", F.col("toxic").cast("boolean").alias("toxic")).dropDuplicates(["doc_id"])
    sizes = {row["toxic"]: row["count"] for row in own.groupBy("toxic").count().collect()}
    mine = [own.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for kind in (True, False)]
    sample = F.broadcast(mine[0].union(mine[1]))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, "doc_id").select("text", "toxic")
    # Only features that enough texts hold, and toxic ones more often than chance, can tell; no others reach the driver.
    each = {kind: max(size / SAMPLE, 1) for kind, size in sizes.items()}
    share = sizes.get(True, 0) / max(sum(sizes.values()), 1)
    counted = texts.mapInArrow(_count_features, "feature long, toxic long, others long").groupBy("feature")
    counted = counted.agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others"))
    toxic = F.col("toxic") * each.get(True, 1)
    expected = share * (toxic + F.col("others") * each.get(False, 1))
    telling = (F.col("toxic") + F.col("others") >= 3) & (toxic - expected > F.sqrt(expected + min(each.values(), default=1)))
    listed = np.append(hash_words(" ".join(WORD_LISTS.values()), PUNCTUATION), _ADDRESSED)
    found = counted.where(telling).select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    known = np.unique(np.append(found, listed))

    rows = texts.mapInArrow(_list_features(known), "toxic boolean, features binary").toArrow()
    toxic = rows["toxic"].to_numpy().astype(int)
    found = np.maximum(np.bincount(toxic, minlength=2), 1)
    weights = np.array([sizes.get(False, 0) / found[0], sizes.get(True, 0) / found[1]])[toxic]
    return fit(toxic, [known[np.frombuffer(own.as_buffer(), dtype="<u4")] for own in rows["features"]], weights)
