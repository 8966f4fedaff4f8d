"""Resharding that moves the fewest bytes.

Each old shard is divided into blocks by document id. From the block sizes and
the new capacities a minimum-cost flow decides how many bytes go from each old
shard to each new one; whole blocks then follow the flow. Only the block table,
whose size is fixed by its parameters, reaches the driver. Shards that neither
lose nor gain a block keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks per old shard: blocks of a shard are its units of transfer.
BLOCKS = 512


def transfers(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Cheapest amounts to send from each source to each target: successive shortest paths.

    The capacities must hold the whole supply. ``cost`` is that of one unit.
    """
    sources, targets = len(supply), len(capacity)
    flow = [[0] * targets for _ in supply]
    left, room = list(supply), list(capacity)
    while any(left):
        distance = [0 if amount else float("inf") for amount in left] + [float("inf")] * targets
        previous = [-1] * (sources + targets)
        changed = True
        while changed:  # shortest paths; sending flow back earns its cost
            changed = False
            for i in range(sources):
                for j in range(targets):
                    if distance[i] + cost[i][j] < distance[sources + j]:
                        distance[sources + j], previous[sources + j], changed = distance[i] + cost[i][j], i, True
                    if flow[i][j] and distance[sources + j] - cost[i][j] < distance[i]:
                        distance[i], previous[i], changed = distance[sources + j] - cost[i][j], sources + j, True
        last = min((j for j in range(targets) if room[j]), key=lambda j: distance[sources + j])
        path, node = [], sources + last
        while previous[node] >= 0:
            path.append((previous[node], node))
            node = previous[node]
        backward = [flow[b][a - sources] for a, b in path if a >= sources]
        amount = min(left[node], room[last], *backward)
        for a, b in path:
            if a < sources:
                flow[a][b - sources] += amount
            else:
                flow[b][a - sources] -= amount
        left[node] -= amount
        room[last] -= amount
    return flow


def place_blocks(sizes: dict[tuple[int, int], int], old_shards: int, new_shards: int) -> dict[tuple[int, int], int]:
    """New shard of each (old shard, block): whole blocks, largest first, follow the cheapest transfers.

    Afterwards single blocks move from the fullest to the emptiest shard as long
    as that makes their sizes more equal.
    """
    supply = [0] * old_shards
    for (old, _), size in sizes.items():
        supply[old] += size
    total = sum(supply)
    capacity = [total * (j + 1) // new_shards - total * j // new_shards for j in range(new_shards)]
    flow = transfers(supply, capacity, [[int(i != j) for j in range(new_shards)] for i in range(old_shards)])
    place, filled = {}, [0] * new_shards
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        target = max(range(new_shards), key=lambda j: (flow[key[0]][j], capacity[j] - filled[j], -j))
        flow[key[0]][target] -= size
        filled[target] += size
        place[key] = target
    inside = [{key for key, target in place.items() if target == j} for j in range(new_shards)]
    for _ in range(4 * len(sizes)):
        full, empty = (pick(range(new_shards), key=lambda j: (filled[j], j)) for pick in (max, min))
        gap = filled[full] - filled[empty]
        key = min(inside[full], key=lambda key: (abs(gap - 2 * sizes[key]), key), default=None)
        if key is None or not 0 < sizes[key] < gap:
            break
        for shard, sign in ((full, -1), (empty, 1)):
            filled[shard] += sign * sizes[key]
        inside[full].remove(key)
        inside[empty].add(key)
        place[key] = empty
    return place


def text_bytes() -> Column:
    """Stored size of a document: its UTF-8 bytes and eight for the id."""
    return (F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 8).cast("long")


def plan_shards(documents: DataFrame, old_shard: Column, old_shards: int, new_shards: int, blocks: int = BLOCKS) -> DataFrame:
    """Where each block goes: (old_shard, block, shard, first_slot, moved).

    ``old_shard`` gives each document's present shard, from 0 to ``old_shards``
    - 1; null counts as 0. ``first_slot`` is the number of documents in the
    shard's earlier blocks. The new sizes differ by about the smallest blocks.
    """
    sized = documents.select(*block_of(old_shard, blocks), text_bytes().alias("size"))
    table = sized.groupBy("old_shard", "block").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    place = place_blocks({(row.old_shard, row.block): row.size for row in table}, old_shards, new_shards)
    filled, rows = [0] * new_shards, []
    for row in sorted(table):
        shard = place[row.old_shard, row.block]
        rows.append((row.old_shard, row.block, shard, filled[shard], shard != row.old_shard))
        filled[shard] += row.n
    schema = "old_shard int, block int, shard int, first_slot long, moved boolean"
    return documents.sparkSession.createDataFrame(rows, schema)


def block_of(old_shard: Column, blocks: int) -> tuple[Column, Column]:
    """Old shard and block of a document."""
    block = F.pmod(F.xxhash64(F.lit("block"), F.col("doc_id")), F.lit(blocks))
    return F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"), block.cast("int").alias("block")


def rewrite_shards(
    documents: DataFrame, old_shard: Column, plan: DataFrame, folder: str, blocks: int = BLOCKS
) -> DataFrame:
    """Write the shards that gain or lose blocks as ``folder``/shard=N.

    Returns all documents with the columns of their block in the plan: those of
    rewritten shards as read back, the others from where they lie, since their
    files remain valid. Columns of those names are replaced. The plan has at most
    old shards times ``blocks`` rows and is broadcast.
    """
    moved = plan.where("moved")
    affected = moved.select("shard").union(moved.select("old_shard")).distinct()
    keys = block_of(old_shard, blocks)
    own = documents.withColumns({"_old_shard": keys[0], "_block": keys[1]}).drop(*plan.columns)
    keyed = own.withColumnsRenamed({"_old_shard": "old_shard", "_block": "block"})
    rewritten = keyed.join(F.broadcast(plan.join(affected, "shard", "left_semi")), ["old_shard", "block"])
    spread = rewritten.repartition("shard", F.col("block") % 8)
    spread.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    files = documents.sparkSession.read.schema(spread.schema).parquet(folder)
    staying = keyed.join(F.broadcast(plan.join(affected, "shard", "left_anti")), ["old_shard", "block"])
    return files.unionByName(staying)
