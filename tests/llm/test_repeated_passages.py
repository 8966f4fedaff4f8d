"""Removal of repeated passages against a comparison of all windows. All texts are made up."""

from __future__ import annotations

import random

import pytest

from caseflow.llm import census, repeated_passages

SIZE = repeated_passages.WINDOW


def _without_repeats(rows):
    """(doc_id, n_words, n_removed, text) of each row, by comparing every window with those of smaller ids."""
    holders = {}
    split = [(doc_id if doc_id is not None else repeated_passages.LAST, (text or "").encode().split()) for doc_id, text in rows]
    for doc_id, words in split:
        for k in range(len(words) - SIZE + 1):
            window = tuple(words[k : k + SIZE])
            holders[window] = min(holders.get(window, doc_id), doc_id)
    found = []
    for (own, _), (doc_id, words) in zip(rows, split):
        gone = set()
        for k in range(len(words) - SIZE + 1):
            if holders[tuple(words[k : k + SIZE])] < doc_id:
                gone.update(range(k, k + SIZE))
        kept = b" ".join(word for k, word in enumerate(words) if k not in gone).decode()
        found.append((own, len(words), len(gone), kept))
    return found


def _rows():
    dice = random.Random(3)
    prose = lambda size: [dice.choice("ab") + dice.choice(["", "é", "x.", "Y"]) * dice.randrange(3) for _ in range(size)]
    line = prose(15)
    rows = [(None, " ".join(line)), (None, " ".join(line)), (7, None), (8, ""), (9, " \n"), (10, "x")]
    for k in range(11, 240):
        words = prose(dice.randrange(80))
        for _ in range(dice.randrange(3)):
            source = (dice.choice(rows)[1] or "").split() if dice.random() < 0.5 else line
            start = dice.randrange(len(source) + 1)
            at = dice.randrange(len(words) + 1)
            words[at:at] = source[start : start + dice.choice([12, 13, 14, 40])]
        rows.append((k, dice.choice([" ", "\n", "\t  "]).join(words) + dice.choice(["", " "])))
    rows += [rows[50], (60, " ".join(line * 3)), (5, rows[40][1]), (300, "w " * 200_000)]
    dice.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_bytes", [700, census.BLOCK_BYTES])
def test_removal(spark, monkeypatch, block_bytes):
    rows = _rows()
    deal = census.deal
    monkeypatch.setattr(repeated_passages, "deal", lambda documents: deal(documents, block_bytes))
    if block_bytes < 1000:  # the longest text would make too many blocks
        rows = [row for row in rows if row[0] != 300]
    table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, block int")
    got = [tuple(row) for row in repeated_passages.remove_repeated_passages(table).collect()]
    order = lambda row: (row[0] is None, row)
    assert sorted(got, key=order) == sorted(_without_repeats(rows), key=order)


def test_automaton_knows_all_runs_and_no_others():
    dice = random.Random(1)
    automaton, added = repeated_passages.SuffixAutomaton(), []
    for _ in range(60):
        words = [dice.choice([b"a", b"b", b"c"]) for _ in range(dice.randrange(1, 12))]
        held = [any(words[k - 3 : k + 1] == own[j : j + 4] for own in added for j in range(len(own) - 3)) for k in range(3, len(words))]
        assert automaton.matches(words, 4)[3:] == held
        automaton.add(words)
        added.append(words)


def test_no_documents(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
