"""Alignment of two tokenizers' tokens over whole texts.

Tokens are aligned where tokens of both end at the same byte. Everything in a task
is columns of an Arrow table: token ids are flattened with the number of the text
they come from, a running sum of their bytes within each text says where they end,
and a hash join on (text, end) finds the ends that both tokenizers share. How
often two tokens end together is counted per batch, and Spark adds the counts up.

Both tokenizers are told to treat a single space before a word as the start of
that word, so texts are cut there and each different stretch of a batch is
tokenized and aligned once, however often it occurs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import SPACE, chunks, text_buffers

#: Text bytes and stretches of them aligned at once; of longer texts, this much after the other.
CHUNK_BYTES = 4 << 20
#: Different stretches that a tokenizer reads as one text.
WORDS_AT_ONCE = 256

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Vocabulary(NamedTuple):
    """A tokenizer: ids of texts that each follow a space, all in a row, and the bytes of each id."""

    encode: Callable[[list[str]], np.ndarray]
    spelled: pa.Array


#: How byte-level vocabularies split a text before they merge letters.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes in: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(plain))
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary file of the ``tokenizers`` library, whose ids are in the order of its merges.

    The ``tiktoken`` library encodes by it, which gives the same ids in a fifth of the time.
    """
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["id"] for token in content["added_tokens"]}
    letters, numbers = _byte_letters(), content["model"]["vocab"]
    spelled = [b""] * (max([*numbers.values(), *special]) + 1)
    for token, number in numbers.items():
        if number not in special:
            spelled[number] = bytes(letters[letter] for letter in token)
    ranks = {token: number for number, token in enumerate(spelled) if token}
    encoding = Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    one = lambda text: encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int32)
    encode = lambda texts: np.concatenate([one(text) for text in texts])
    return Vocabulary(encode, pa.array(spelled, pa.large_binary()))


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """A ``sentencepiece`` model, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    spelled = []
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        spelled.append(bytes([int(piece[1:-1], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode())
    encode = lambda texts: np.fromiter(chain.from_iterable(model.encode(texts, num_threads=1)), np.int32)
    return Vocabulary(encode, pa.array(spelled, pa.large_binary()))


def _lists(tokens: list[np.ndarray]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(own) for own in tokens]))
    flat = np.concatenate([np.zeros(0, np.int32), *tokens])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def _joined(parts: pa.Array, counts: np.ndarray, mark: str) -> pa.Array:
    """``parts`` joined with ``mark``, so many at a time."""
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, parts), pa.scalar(mark, pa.large_string()))


def _tokenize(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Ids of each of ``texts``. Those without outer white space are encoded many at once and cut where each ends."""
    plain = pc.and_not(pc.equal(pc.utf8_trim_whitespace(texts), texts), pc.match_substring(texts, "▁"))
    words, others = texts.filter(plain), texts.filter(pc.invert(plain))
    at_once = np.diff(np.append(np.arange(0, len(words), WORDS_AT_ONCE), len(words)))
    together = vocabulary.encode(_joined(words, at_once, " ").to_pylist()) if len(words) else np.zeros(0, np.int32)
    ends = np.cumsum(pc.binary_length(vocabulary.spelled).to_numpy()[together])
    word_ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
    cuts = np.searchsorted(ends, word_ends, side="right")
    if len(words) and not np.array_equal(np.append(0, ends)[cuts], word_ends):  # some text is changed, so the ends don't tell
        return _lists([vocabulary.encode([text]) for text in texts.to_pylist()])
    own = pa.ListArray.from_arrays(pa.array(np.append(0, cuts), pa.int32()), pa.array(together))
    rest = _lists([vocabulary.encode([text]) for text in others.to_pylist()])
    mask = plain.to_numpy(zero_copy_only=False)
    place = np.where(mask, np.cumsum(mask) - 1, len(words) + np.cumsum(~mask) - 1)
    return pa.concat_arrays([own, rest]).take(pa.array(place))


def _stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before each word that follows a single space: the parts without that space, and the text of each."""
    low = int(bounds[0])
    text, cuts = data[low : int(bounds[-1])], bounds - low
    spaces = np.flatnonzero(text[1:-1] == 32) + 1 if len(text) > 2 else np.zeros(0, np.int64)
    before, after = text[spaces - 1], text[spaces + 1]
    # White space outside ASCII begins with one of these bytes; next to it, a space may belong to what comes before.
    perhaps_space = (before >= 128) & np.isin(after, [0xC2, 0xE1, 0xE2, 0xE3])
    row = np.searchsorted(cuts, spaces, side="right") - 1
    inside = (spaces > cuts[row]) & (spaces < cuts[row + 1] - 1)
    spaces = spaces[inside & ~SPACE[before] & ~SPACE[after] & ~perhaps_space]
    rows = np.flatnonzero(np.diff(cuts))
    kept = np.ones(len(text), dtype=bool)
    kept[spaces] = False
    starts = np.sort(np.concatenate([cuts[rows], spaces]))
    owner = np.searchsorted(cuts, starts, side="right") - 1
    place = np.concatenate([[0], np.cumsum(kept)])
    offsets = np.append(place[starts], place[-1]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(text[kept].tobytes())]
    return pa.Array.from_buffers(pa.large_utf8(), len(starts), buffers), owner


def _ends(tokens: pa.ListArray, spelled: pa.Array) -> pa.Table:
    """All tokens in a row: text, end (bytes of the text up to there), token, and place in the row."""
    text, token = tokens.value_parent_indices(), tokens.flatten()
    total = pc.cumulative_sum(pc.binary_length(spelled).take(token)).to_numpy(zero_copy_only=False)
    first = np.append(0, total)[tokens.offsets.to_numpy()[:-1] - tokens.offsets[0].as_py()]
    end = total - first[text.to_numpy()]
    return pa.table({"text": text, "end": end, "token": token, "at": np.arange(len(token))})


def _spells(tokens: pa.ListArray, spelled: pa.Array, texts: pa.Array) -> np.ndarray:
    """Whether the bytes of each text's tokens are a space and the text."""
    joined = pa.LargeListArray.from_arrays(tokens.offsets.cast(pa.int64()), spelled.take(tokens.flatten()))
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    spaced = pc.binary_join_element_wise(empty, texts.cast(pa.large_binary()), space)
    return pc.equal(pc.binary_join(joined, empty), spaced).to_numpy(zero_copy_only=False)


class Aligned(NamedTuple):
    """Alignment of a number of texts: counts per text, the linked tokens of all in a row, and where which end together."""

    valid: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    a: pa.Table
    b: pa.Table
    links: pa.Table


def align(texts: pa.Array, a: Vocabulary, b: Vocabulary) -> Aligned:
    """Align the tokens of ``texts``, each of which follows a space. Texts that a tokenizer changes have none."""
    tokens = [_tokenize(texts, vocabulary) for vocabulary in (a, b)]
    valid = np.logical_and(*(_spells(own, v.spelled, texts) for own, v in zip(tokens, (a, b))))
    if not valid.all():
        tokens = [pc.if_else(pa.array(valid), own, pa.scalar([], own.type)) for own in tokens]
    ends_a, ends_b = _ends(tokens[0], a.spelled), _ends(tokens[1], b.spelled)
    links = ends_a.join(ends_b, ["text", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    links = links.sort_by([("at", "ascending"), ("at_b", "ascending")])
    counts = [np.bincount(own["text"].to_numpy(), minlength=len(texts)) for own in (ends_a, ends_b, links)]
    return Aligned(valid, *counts, ends_a, ends_b, links)


def _write_groups(aligned: Aligned) -> pa.Array:
    """Groups of each text: ids between shared ends as ``a1,a2|b1``, joined with semicolons."""
    sides = []
    for tokens, at in ((aligned.a, "at"), (aligned.b, "at_b")):
        ids = tokens["token"].cast(pa.large_string()).combine_chunks()
        sides.append(_joined(ids, np.diff(aligned.links[at].to_numpy() + 1, prepend=0), ","))
    return _joined(pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), aligned.n_links, ";")


def _chunks(column: pa.Array) -> Iterator[Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """A number of whole texts after the other, in parts of a bounded size.

    A part holds its different stretches, and of each stretch in turn the text's
    number and the number among the different ones.
    """
    data, bounds = text_buffers(column)

    def cut(first: int, last: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        stretches, owner = _stretches(data, bounds[first : last + 1])
        sizes = np.cumsum(pc.binary_length(stretches).to_numpy())
        begin = 0
        while begin < len(stretches):
            end = max(int(np.searchsorted(sizes, sizes[begin] + CHUNK_BYTES)), begin + 1)
            coded = stretches.slice(begin, end - begin).dictionary_encode()
            yield coded.dictionary, owner[begin:end] + first, coded.indices.to_numpy()
            begin = end

    return (cut(first, last) for first, last in chunks(bounds, CHUNK_BYTES))


def _pair_codes(links: pa.Table) -> np.ndarray:
    return (links["token"].to_numpy().astype(np.int64) << 32) | links["token_b"].to_numpy()


def _count_pairs(vocabularies: Callable[[], tuple[Vocabulary, Vocabulary]]):
    """Task function: how often each two tokens end together, by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = vocabularies()
        for batch in batches:
            partial = []
            for texts in _chunks(batch.column(0)):
                found = [(align(parts, a, b), owner, part) for parts, owner, part in texts]
                # A text that a tokenizer changes anywhere has no tokens at all.
                changed = {row for aligned, owner, part in found for row in owner[~aligned.valid[part]].tolist()}
                for aligned, owner, part in found:
                    kept = part[~np.isin(owner, list(changed))] if changed else part
                    times = np.bincount(kept, minlength=len(aligned.valid))
                    counted = pa.table({"pair": _pair_codes(aligned.links), "n": times[aligned.links["text"].to_numpy()]})
                    partial.append(counted.group_by("pair", use_threads=False).aggregate([("n", "sum")]))
            if partial:
                merged = pa.concat_tables(partial).group_by("pair", use_threads=False).aggregate([("n_sum", "sum")])
                yield from merged.rename_columns(["pair", "n"]).combine_chunks().to_batches()

    return run


def _describe(vocabularies: Callable[[], tuple[Vocabulary, Vocabulary]], pairs: np.ndarray, counts: np.ndarray):
    """Task function: each document's alignment, given the sorted ``pairs`` of the corpus and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = vocabularies()
        second = pairs & 0xFFFFFFFF
        highest = np.zeros(len(b.spelled), dtype=np.int64)
        np.maximum.at(highest, second, counts)
        best = counts == highest[second]
        for batch in batches:
            sums = np.zeros((5, len(batch)), dtype=np.int64)
            changed = np.zeros(len(batch), dtype=bool)
            groups: list[list[str]] = [[] for _ in range(len(batch))]
            for parts, owner, part in (part for texts in _chunks(batch.column(1)) for part in texts):
                aligned = align(parts, a, b)
                changed[owner[~aligned.valid[part]]] = True
                at = np.minimum(np.searchsorted(pairs, _pair_codes(aligned.links)), max(len(pairs) - 1, 0))
                text = aligned.links["text"].to_numpy()
                per_part = [aligned.n_a, aligned.n_b, aligned.n_links]
                per_part += [np.bincount(text, value[at], len(parts)).astype(np.int64) for value in (best, counts)]
                for total, values in zip(sums, per_part):
                    np.add.at(total, owner, values[part])
                rows, sizes = np.unique(owner, return_counts=True)
                written = _joined(_write_groups(aligned).take(pa.array(part)), sizes, ";")
                for row, own in zip(rows.tolist(), written.to_pylist()):
                    groups[row].append(own)
            sums[:, changed] = 0
            n_a, n_b, n_links, n_best, count_sum = map(pa.array, sums)
            texts = pa.array(["" if gone else ";".join(own) for gone, own in zip(changed.tolist(), groups)])
            columns = [batch.column(0), n_a, n_b, n_links, n_links, n_best, count_sum, texts]
            yield pa.RecordBatch.from_arrays(columns, names=[name.split()[0] for name in _ALIGNED.split(", ")])

    return run


def align_tokenizers(documents: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align two tokenizers over ``documents`` (doc_id, text).

    ``byte_level`` (A) is the path of a byte-level ``tokenizers`` file and
    ``pieces`` (B) that of a ``sentencepiece`` model, which every executor can
    read; by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``. Both read a space and the text; names of special tokens in
    a text are plain text.

    Returns one row per document: doc_id; n_a and n_b tokens; n_groups, the
    stretches between bytes where tokens of both end; n_links, the pairs of tokens
    that end together; n_best, those links whose pair is the most frequent one of
    its B token in all documents, ties included; count_sum, the links' frequencies
    added up; and ``groups``, the ids of each group (``a1,a2|b1;a3|b2,b3``). Null
    and empty texts, and those whose tokens don't spell the same bytes, have no
    tokens. Repeated rows count as often as they occur. Other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_level = byte_level or os.path.join(folder, "byte_bpe_50k.json")
    pieces = pieces or os.path.join(folder, "piece_bpe_32k.model")
    vocabularies = lambda: (byte_vocabulary(byte_level), piece_vocabulary(pieces))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    partial = texts.select("text").mapInArrow(_count_pairs(vocabularies), "pair long, n long")
    # Of two tokens that end together, one ends with the other: so the vocabularies bound the number of pairs, whatever the corpus.
    totals = partial.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 0").toArrow().sort_by("pair")
    pairs, counts = totals["pair"].to_numpy(), totals["n"].to_numpy()
    return texts.mapInArrow(_describe(vocabularies, pairs, counts), _ALIGNED)
