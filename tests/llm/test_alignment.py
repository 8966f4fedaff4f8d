"""Token alignment against a token-by-token computation with the tokenizers' own libraries. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caseflow.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "a\n  b", "a  b", "a   b", "x▁ y", "▁", "　 x"]
ODD += ["<s> </s> <|endoftext|> <0x41>", "é é 你好 世界 x", "it's 's  's 12 34a ?! ...", "\x00 a", "ﬁ ½ 🙂🙂 x", "b" * 3000 + "   c"]


def _alignments(texts):
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    spelled_a = alignment.byte_vocabulary(f"{FOLDER}/byte_bpe_50k.json").spelled.to_pylist()
    spelled_b = alignment.piece_vocabulary(f"{FOLDER}/piece_bpe_32k.model").spelled.to_pylist()
    found, together = [], Counter()
    for text in texts:
        sides = []
        for ids, spelled in ((a.encode(f" {text}", add_special_tokens=False).ids, spelled_a), (b.encode(text or ""), spelled_b)):
            if not text or b"".join(spelled[k] for k in ids) != f" {text}".encode():
                ids = []
            sides.append(dict(zip(accumulate(len(spelled[k]) for k in ids), ids)))
        if not all(sides):
            sides = [{}, {}]
        shared = sorted(sides[0].keys() & sides[1].keys())
        links = [(sides[0][end], sides[1][end]) for end in shared]
        together.update(links)
        within = lambda side, low, high: ",".join(str(k) for end, k in side.items() if low < end <= high)
        groups = ["|".join(within(side, low, high) for side in sides) for low, high in zip([0, *shared], shared)]
        found.append((len(sides[0]), len(sides[1]), links, ";".join(groups)))
    best = {}
    for (_, k), count in together.items():
        best[k] = max(best.get(k, 0), count)
    return [
        (n_a, n_b, len(links), len(links), sum(together[x] == best[x[1]] for x in links), sum(together[x] for x in links), groups)
        for n_a, n_b, links, groups in found
    ]


@pytest.mark.parametrize("chunk_bytes", [40, alignment.CHUNK_BYTES])
def test_alignment(spark, monkeypatch, chunk_bytes):
    dice = random.Random(0)
    parts = ["the", "of", "Reading", "naïve", "x1", ",", ".\n", "\t", "", "antidisestablishment", "ing", "über"]
    texts = ODD + [" ".join(dice.choices(parts, k=dice.randrange(60))) for _ in range(60)]
    if chunk_bytes < 100:  # within this process, as tasks have their own setting
        monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
        import pyarrow as pa

        vocabularies = lambda: (
            alignment.byte_vocabulary(f"{FOLDER}/byte_bpe_50k.json"),
            alignment.piece_vocabulary(f"{FOLDER}/piece_bpe_32k.model"),
        )
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
        counted = pa.Table.from_batches(alignment._count_pairs(vocabularies)([batch.select(["text"])])).sort_by("pair")
        describe = alignment._describe(vocabularies, counted["pair"].to_numpy(), counted["n"].to_numpy())
        got = [tuple(row.values())[1:] for found in describe([batch]) for row in found.to_pylist()]
    else:
        rows = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, n_a int")
        got = [tuple(row)[1:] for row in alignment.align_tokenizers(rows.repartition(3)).orderBy("doc_id").collect()]
    assert got == _alignments(texts)


def test_no_documents(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    nulls = alignment.align_tokenizers(spark.createDataFrame([(None, None)], "doc_id long, text string"))
    assert [tuple(row) for row in nulls.collect()] == [(None, 0, 0, 0, 0, 0, 0, "")]
