"""Merkle manifest of a table: one hash of everything, and for each row the proof that it belongs to it.

Rows are leaves, put in order within groups. Every 16 consecutive nodes of a
group become one, until one is left; the groups' nodes, in order of the groups,
go the same way up to the root. A proof holds the runs of nodes on the way up, so
that anyone can recompute the root from a leaf.

The digits of a leaf's rank say which run it is in at each level. Grouping them
away one after the other nests the leaves of a block of 4096 in one row, children
within their parents; the tops of blocks are the leaves of the next, 4096 times
smaller round. On the way back, each block learns the path above it by another
grouping and unfolds its rows with their proofs, so no leaf is ever joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.storage import saved

#: Nodes that become one, and levels of them within a block.
RUN = 16
LEVELS = 3
BLOCK = RUN**LEVELS
#: Leaves sorted in one task.
SORTED_ROWS = 500_000

_PATH = "array<struct<place: int, run: array<string>>>"


def row_hash(*values: Column | str) -> Column:
    """Hash of a row's values as text, each with its length in UTF-8 bytes, so that no two rows read the same."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash_of_run(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (group, place, hash, item) with the rank within the group, from 0, and the group's size.

    Sorted ranges are numbered each for itself and continue where the ranges
    before them end, so a group of any size is spread over tasks.
    """
    ranges = max(1, -(-leaves.count() // SORTED_ROWS))
    numbered = leaves.withColumn("_row", F.monotonically_increasing_id())
    dealt = numbered.repartitionByRange(ranges, "group", "place", "hash", "_row")
    dealt = saved(dealt.withColumn("range", F.spark_partition_id()), "sorted-leaves")
    counted = dealt.groupBy("group", "range").count()
    by_range = Window.partitionBy("group").orderBy("range")
    before = F.sum("count").over(by_range.rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("count").over(Window.partitionBy("group"))
    starts = counted.select("group", "range", F.coalesce(before, F.lit(0)).alias("before"), size.alias("size"))
    within = F.row_number().over(Window.partitionBy("group", "range").orderBy("place", "hash", "_row")) - 1
    ranked = dealt.withColumn("within", within).join(starts, ["group", "range"])
    return ranked.select("group", (F.col("before") + F.col("within")).alias("rank"), "size", "hash", "item")


def _roll_up(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (group, rank, size, hash, item): group, block, size, hash of the top, nested runs."""
    digit = lambda level: F.pmod(F.floor(F.col("rank") / RUN**level), F.lit(RUN)).cast("int").alias(f"digit{level}")
    block = F.floor(F.col("rank") / BLOCK).cast("long").alias("block")
    rows = nodes.select("group", block, "size", *(digit(level) for level in range(LEVELS)), "hash", "item")
    rows = rows.repartition("group", "block")
    below = "item"
    for level in range(LEVELS):
        left = [f"digit{above}" for above in range(level + 1, LEVELS)]
        child = F.struct(F.col(f"digit{level}").alias("place"), "hash", F.col(below).alias("below"))
        rows = rows.groupBy("group", "block", "size", *left).agg(F.sort_array(F.collect_list(child)).alias("run"))
        # A group's only node at a level is its top already.
        top = F.when(F.col("size") > RUN**level, _hash_of_run(F.col("run.hash"))).otherwise(F.col("run")[0]["hash"])
        rows, below = rows.withColumn("hash", top), "run"
    return rows.select("group", "block", "size", "hash", "run")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of ``nodes``, then blocks of their tops, and so on until each group has one."""
    rounds = []
    while True:
        rounds.append(saved(_roll_up(nodes), "manifest-blocks"))
        if (rounds[-1].agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return rounds
        item = F.struct("group", "block").alias("item")
        size = F.ceil(F.col("size") / BLOCK).cast("long").alias("size")
        nodes = rounds[-1].select("group", F.col("block").alias("rank"), size, "hash", item)


def _unfold(blocks: DataFrame) -> DataFrame:
    """Items of ``blocks`` that know the ``path`` above them: item, hash, subroot and the whole path."""
    rows = blocks.withColumn("hash", F.lit(None).cast("string"))
    for level in reversed(range(LEVELS)):
        run = F.when(F.col("size") > RUN**level, F.col("run.hash")).alias("hashes")
        rows = rows.select("size", "subroot", "path", run, F.explode("run").alias("node"))
        step = F.array(F.struct(F.col("node.place").alias("place"), F.col("hashes").alias("run")))
        path = F.when(F.col("hashes").isNull(), F.col("path")).otherwise(F.concat(step, "path"))
        below = F.col("node.below").alias("run" if level else "item")
        rows = rows.select("size", "subroot", path.alias("path"), F.col("node.hash").alias("hash"), below)
    return rows


def _tell(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``blocks`` with the subroot and path that ``above`` (group, block, subroot, path) holds for each."""
    both = blocks.select("group", "block", "size", "run").unionByName(above, allowMissingColumns=True)
    told = [F.first(name, ignorenulls=True).alias(name) for name in ("size", "run", "subroot", "path")]
    return both.groupBy("group", "block").agg(*told)


def prove(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with their ``subroot``, the ``root`` of all, and the ``proof`` of each.

    ``leaf`` names the column of hashes, see ``row_hash``. Groups come in the order
    of their names in UTF-8, null first; leaves in that of ``order``, null first,
    and equal ones in that of their hashes. ``proof`` lists, from the leaf up, each
    run of nodes and the place in it (from 0) of the node that leads to the leaf;
    it is empty for the only leaf of a table. Repeated rows are leaves of their
    own. An empty table gives no rows.
    """
    columns = leaves.columns
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group")
    item = F.struct(*(F.col(column).alias(f"c{k}") for k, column in enumerate(columns))).alias("item")
    rounds = _climb(_ranked(leaves.select(name, F.col(order).alias("place"), F.col(leaf).alias("hash"), item)))
    tops = rounds[-1].select(
        F.lit("").alias("group"), F.col("group").alias("place"), "hash", F.struct("group", "block").alias("item")
    )
    groups = _climb(_ranked(tops))
    top = groups[-1].first()
    root = F.lit(top["hash"] if top else None).cast("string").alias("root")
    nothing = F.lit(None).cast("string").alias("subroot"), F.array().cast(_PATH).alias("path")
    below = [*reversed(groups[:-1]), *reversed(rounds)]
    rows = _unfold(groups[-1].select("size", "run", *nothing))
    for k, blocks in enumerate(below):
        subroot = F.col("hash") if k == len(groups) - 1 else F.col("subroot")
        above = rows.select("item.group", "item.block", subroot.alias("subroot"), "path")
        rows = _unfold(_tell(blocks, above))
    own = [F.col(f"item.c{k}").alias(column) for k, column in enumerate(columns)]
    return rows.select(*own, "subroot", root, F.col("path").alias("proof"))


def siblings_hash(proof: Column | str) -> Column:
    """Hash of all that a proof adds to its leaf: the other nodes of its runs, from the leaf up."""
    others = lambda step: F.array_join(F.filter(step["run"], lambda _, k: k != step["place"]), "")
    return F.sha2(F.array_join(F.transform(proof, others), ""), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """Root that follows from a leaf's hash and the proof; it is the manifest's only if the row is unchanged."""
    own = F.col(leaf) if isinstance(leaf, str) else leaf
    placed = lambda node, step: F.transform(step["run"], lambda hash_, k: F.when(k == step["place"], node).otherwise(hash_))
    return F.aggregate(proof, own, lambda node, step: _hash_of_run(placed(node, step)))
