"""The Merkle manifest against a tree built in plain Python. All rows are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from caseflow.llm import manifest

SCHEMA = "doc_id long, source string, text string, root string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Top of ``nodes``, and for each the other nodes of the runs above it, in one string."""
    others, below = [""] * len(nodes), [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, own in enumerate(below):
            run = nodes[k - k % 16 : k - k % 16 + 16]
            for leaf in own:
                others[leaf] += "".join(run[: k % 16] + run[k % 16 + 1 :])
        nodes = [_hash(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
        below = [sum(below[k : k + 16], []) for k in range(0, len(below), 16)]
    return nodes[0], others


def _proved(rows):
    leaf = manifest.row_hash("doc_id", "source", "text").alias("leaf")
    proved = manifest.prove(rows.select("doc_id", "source", "text", leaf), "source", "doc_id")
    return proved.withColumns(
        {"siblings": manifest.siblings_hash("proof"), "folded": manifest.fold("leaf", "proof")}
    )


def test_proofs_lead_from_every_leaf_to_the_root(spark):
    rows = [(k, "large", f"text é {k}") for k in range(4500)] + [(k, f"s{k % 20}", None) for k in range(5000, 5300)]
    rows += [(1, None, ""), (2, "alone", "x"), (None, "ä", "x"), (3, "ä", "y" * 300_000), (4, "", "z"), (4, "", "z")]
    table = spark.createDataFrame([(*row, "own") for row in rows], SCHEMA).repartition(5)
    length = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, _hash(*map(length, row))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    root, above = _tree([top for top, _ in trees])
    want = [
        (leaf, top, root, _hash(own, up))
        for name, (top, others), up in zip(names, trees, above)
        for (*_, leaf), own in zip(sorted(groups[name]), others)
    ]
    proved = _proved(table).cache()
    got = [(row.leaf, row.subroot, row.root, row.siblings) for row in proved.collect()]
    assert sorted(got) == sorted(want)
    assert proved.where("folded != root").isEmpty()
    changed = proved.select(manifest.fold(manifest.row_hash("doc_id", "source", F.lit("changed")), "proof").alias("folded"))
    assert changed.where(F.col("folded") == root).isEmpty()


def test_smallest_tables(spark):
    one = spark.createDataFrame([(None, None, None, "own")], SCHEMA)
    row = _proved(one).first()
    assert row.leaf == row.subroot == row.root == row.folded == _hash("---") and row.proof == []
    assert _proved(one.limit(0)).isEmpty()
