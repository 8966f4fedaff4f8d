"""License notices found by matching template markup.

A template is the wording of a notice with marked regions:
``[[words]]`` may be left out, and ``{{n}}`` stands for up to ``n`` words of any
kind, such as a name. Templates are compiled to automata over words. A place in
a text is accepted when all mandatory wording follows exactly; case, punctuation
and white space don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import PUNCTUATION, Words, hash_words, split_words

#: Phrases that alone point to a license, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual wordings of notices; the first two words of each are mandatory.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0 [[(the License); you may not use this file except in "
        "compliance with the License. [[You may obtain a copy of the License at {{8}}]]]]",
    ),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files [[(the Software)]], to deal in the Software without restriction",
    ),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software[[: you can]] redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3",
    ),
    "cc-by-4.0": ("Licensed under [[a]] [[Creative Commons]] CC BY 4.0",),
    "cc-by-sa-4.0": ("Licensed under [[a]] [[Creative Commons]] CC BY-SA 4.0",),
    "cc-by-nc-4.0": ("Licensed under [[a]] [[Creative Commons]] CC BY-NC 4.0",),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
}

_RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


class Automaton(NamedTuple):
    """States from 0 to ``last``; a state leads on by a word, by any word, or without one."""

    words: list[int | None]
    skips: list[set[int]]
    last: int

    def open(self, states: set[int]) -> set[int]:
        """``states`` and all that they lead to without a word."""
        found, todo = set(states), list(states)
        while todo:
            new = self.skips[todo.pop()] - found
            found |= new
            todo += new
        return found

    def match(self, hashes: list[int]) -> int:
        """Words taken by the longest accepted beginning of ``hashes``; 0 if none."""
        states, taken = self.open({0}), 0
        for k, word in enumerate(hashes):
            states = self.open({s + 1 for s in states if s < self.last and self.words[s] in (None, word)})
            if not states:
                break
            if self.last in states:
                taken = k + 1
        return taken


def compile_template(template: str) -> Automaton:
    """Automaton of a template."""
    words: list[int | None] = []
    skips: list[set[int]] = [set()]
    begun: list[int] = []
    for part in re.split(r"(\[\[|\]\]|\{\{\d+\}\})", template):
        if part == "[[":
            begun.append(len(words))
        elif part == "]]":
            skips[begun.pop()].add(len(words))
        elif part.startswith("{{"):
            for _ in range(int(part[2:-2])):
                skips[len(words)].add(len(words) + 1)
                words.append(None)
                skips.append(set())
        else:
            new = hash_words(part, PUNCTUATION).tolist()
            words += new
            skips += [set() for _ in new]
    return Automaton(words, skips, len(words))


def _places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Positions at which the words of ``phrase`` stand one after another within a text."""
    n = len(words.hashes) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(words.hashes[:n] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words.hashes[at + k] == phrase[k]]
    return at[words.row[at] == words.row[at + len(phrase) - 1]]


def _scan(phrases: dict[str, str], templates: dict[str, tuple[str, ...]]):
    """Task function: license labels of each document."""
    listed = [(hash_words(phrase, PUNCTUATION), label) for phrase, label in phrases.items()]
    automata = [(compile_template(text), label) for label, texts in templates.items() for text in texts]

    def scan_rows(words: Words) -> dict[str, list]:
        bounds = words.bounds()
        first_of = bounds[:-1]
        covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        base: list[set[str]] = [set() for _ in first_of]
        more: list[set[str]] = [set() for _ in first_of]
        places = []
        for phrase, label in listed:
            at = _places(words, phrase)
            places.append(at)
            np.add.at(covered, at, 1)
            np.add.at(covered, at + len(phrase), -1)
            for row in np.unique(words.row[at]).tolist():
                base[row].add(label)
        for automaton, label in automata:
            for at in _places(words, np.array(automaton.words[:2], dtype=np.uint64)).tolist():
                row = int(words.row[at])
                size = automaton.match(words.hashes[at : min(at + automaton.last, int(bounds[row + 1]))].tolist())
                if size:
                    more[row].add(label)
                    covered[at] += 1
                    covered[at + size] -= 1
        at = np.sort(np.concatenate(places)) if places else np.zeros(0, np.int64)
        rows = words.row[at]
        counts = np.bincount(rows, minlength=words.n_rows)
        cuts = np.concatenate([[0], np.cumsum(counts)])
        inside = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
        sizes = np.diff(bounds)
        return {
            "n_words": sizes.tolist(),
            "n_base": counts.tolist(),
            "first_word": [int(at[a] - f) if b > a else None for a, b, f in zip(cuts, cuts[1:], first_of)],
            "last_word": [int(at[b - 1] - f) if b > a else None for a, b, f in zip(cuts, cuts[1:], first_of)],
            "base_labels": [",".join(sorted(labels)) for labels in base],
            "labels": [",".join(sorted(labels | extra)) for labels, extra in zip(base, more)],
            "score": ((inside[bounds[1:]] - inside[bounds[:-1]]) / np.maximum(sizes, 1)).tolist(),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
        for batch in batches:
            for words in split_words(batch.column(1), PUNCTUATION):
                found = scan_rows(words)
                ids = batch.column(0).slice(words.first_row, words.n_rows)
                columns = {name: pa.array(values, types.get(name, pa.int64())) for name, values in found.items()}
                yield pa.RecordBatch.from_pydict({"doc_id": ids} | columns)

    return run


def find_licenses(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, tuple[str, ...]] = TEMPLATES,
) -> DataFrame:
    """License labels of each document (doc_id, text).

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (smallest and largest of them, null without any), base_labels (of
    phrases), labels (of phrases and templates; both sorted, distinct and
    comma-joined) and score, the share of words that lie in license wording.
    Null and empty texts have no words, no labels and the score 0. Repeated rows
    are all returned; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scan(phrases, templates), _RESULT)
