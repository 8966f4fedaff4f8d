"""Groups of near-duplicate texts by an exact Jaccard join with adaptive prefixes.

Two texts are linked when their sets of word shingles have a Jaccard similarity
of at least ``SIMILARITY``; a component is all that links connect. With shingles
in one order for all texts, the rarest first, two linked texts share at least
``m`` shingles within their ``m``-prefixes. Each text picks its own ``m``: where
its prefix holds frequent shingles, a longer prefix that must match more often
leaves fewer candidates to verify.

Shingles that only one text holds can't be shared. They are sorted out first, and
with them all texts that have too many of them to be linked to anything. Texts
with equal sets count as one. Of large groups, most texts are linked by comparing
each with one leader; the join then only looks for links between different
components, so a group of copies never produces all its pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.census import Tally, count_keys, deal, known_totals
from caseflow.llm.storage import saved
from caseflow.llm.words import split_words, windows

SHINGLE_WORDS = 5
#: Smallest Jaccard similarity of a link, in hundredths.
SIMILARITY = 80
#: Longest prefix extension, and the cost of verifying a candidate in looked-up shingles.
MOST_MATCHES = 8
VERIFY_COST = 50
#: Copies of each row of a small side that a hot key is spread over.
SPREAD = 16
#: 64-bit words of the sketch of those of a leader's shingles that a set lacks.
SKETCH_WORDS = 4

_HELD = "doc_id long, row binary, n_shingles long, same string, shingles array<long>"


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: rows and hashes, sorted by both.

    A text of fewer than ``size`` words has all its words as its only shingle.
    """
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for words in split_words(column):
        counts = np.diff(words.bounds())
        for length in range(1, size + 1):
            if length < size and not (counts == length).any():
                continue
            value, row = windows(words, length)
            if length < size:
                short = counts[row] == length
                value, row = value[short], row[short]
            rows.append(row + words.first_row)
            hashes.append(value)
    row, value = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _texts(table: pa.Table) -> pa.Array:
    return pa.concat_arrays(table["text"].chunks)


def _row_key() -> Column:
    """Never null, and equal only for rows of equal doc_id and text."""
    doc_id, text = F.col("doc_id").cast("long").cast("string"), F.col("text").cast("string")
    return F.unhex(F.md5(F.concat(F.coalesce(doc_id, F.lit("")), F.coalesce(F.concat(F.lit("="), text), F.lit("")))))


def _least_overlap(size: Column | np.ndarray):
    """Shingles that a set of ``size`` shares with any set linked to it, at least."""
    return (size * SIMILARITY + 99) // 100


def hold_shared(documents: DataFrame) -> DataFrame:
    """Per text: doc_id, row (its key), n_shingles, same and shingles.

    ``shingles`` are those that other texts hold too, or null if they are too few
    for a link. ``same`` is equal for equal sets, and null for sets of a text alone.
    """
    dealt, blocks = deal(documents)
    # With the same columns both times, the texts are shuffled once.
    dealt = dealt.withColumn("row", _row_key())

    def tally(table: pa.Table) -> list[Tally]:
        _, value = shingle_sets(_texts(table))
        return [Tally(*np.unique(value, return_counts=True), exact=False)]

    def hold(texts: pa.Table, replies: pa.Table) -> pa.Table:
        row, value = shingle_sets(_texts(texts))
        totals = known_totals(replies, 1)[0].counts
        _, place = np.unique(value, return_inverse=True)
        shared = totals[place] > 1
        sizes = np.bincount(row, minlength=len(texts))
        kept = np.bincount(row[shared], minlength=len(texts))
        linked = (kept >= _least_overlap(sizes)) & (sizes > 0)
        cuts = np.concatenate([[0], np.cumsum(kept)])
        value = value[shared].view(np.int64)
        same = [
            hashlib.md5(value[cuts[k] : cuts[k + 1]].tobytes()).hexdigest() if linked[k] and kept[k] == sizes[k] else None
            for k in range(len(texts))
        ]
        taken = linked[row[shared]]
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.where(linked, kept, 0))]), pa.int32())
        listed = pa.ListArray.from_arrays(offsets, pa.array(value[taken]), mask=pa.array(~linked))
        return pa.Table.from_arrays(
            [texts["doc_id"], texts["row"], pa.array(sizes), pa.array(same, pa.string()), listed],
            names=["doc_id", "row", "n_shingles", "same", "shingles"],
        )

    totals = count_keys(dealt, blocks, tally)
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(hold, _HELD)


def prefixes(sets: DataFrame) -> DataFrame:
    """Prefix of each set (doc_id, n, shingles), a row per shingle: doc_id, n, matches, held, shingle.

    ``held`` is the number of shingles that other sets hold, and ``matches`` how
    many shingles of this prefix a linked set shares, or of its own prefix if that
    asks for fewer.
    """
    listed = sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
    holding = F.count("*").over(Window.partitionBy("shingle")).alias("holding")
    counted = listed.select("doc_id", "n", "shingle", holding).where("holding > 1")
    ordered = F.sort_array(F.collect_list(F.struct("holding", "shingle")))
    rows = counted.groupBy("doc_id", "n").agg(ordered.alias("shared")).withColumn("held", F.size("shared"))
    rows = rows.withColumn("least", F.expr(f"(n * {SIMILARITY} + 99) div 100")).where("held >= least")
    # Longer prefixes are looked up in more lists, and leave about one candidate for each `m` places found there.
    places = "aggregate(slice(shared, 1, cast(held - least + m as int)), 0L, (sum, s) -> sum + s.holding)"
    cost = f"transform(sequence(1, {MOST_MATCHES}), m -> struct({places} * (1 + {VERIFY_COST} / m) as cost, m as m))"
    rows = rows.withColumn("matches", F.least(F.expr(f"array_min({cost}).m"), F.col("least")))
    prefix = F.expr("slice(shared, 1, cast(held - least + matches as int))")
    return rows.select("doc_id", "n", "matches", "held", F.explode(prefix).alias("s")).select(
        "doc_id", "n", "matches", "held", "s.shingle"
    )


def compare(pairs: DataFrame, sets: DataFrame, *more: Column) -> DataFrame:
    """``pairs`` (a, b) of sets with the size of their overlap, whether they are linked, and ``more`` about both."""

    def side(name: str) -> DataFrame:
        return sets.select(*(F.col(c).alias(f"{name}_{c}") for c in ("doc_id", "n", "shingles")))

    joined = pairs.join(side("a"), F.col("a") == F.col("a_doc_id")).join(side("b"), F.col("b") == F.col("b_doc_id"))
    compared = joined.withColumn("overlap", F.size(F.array_intersect("a_shingles", "b_shingles")))
    linked = 100 * F.col("overlap") >= SIMILARITY * (F.col("a_n") + F.col("b_n") - F.col("overlap"))
    return compared.select("a", "b", "overlap", linked.alias("linked"), *more)


def connect(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (doc_id, component) after joining components that ``links`` (a, b) connect.

    Each round gives a component the smallest one it is linked to, and then that
    one's own; the number of rounds grows with the logarithm of the longest chain.
    """
    ends = links.join(labels.select(F.col("doc_id").alias("a"), F.col("component").alias("x")), "a")
    ends = ends.join(labels.select(F.col("doc_id").alias("b"), F.col("component").alias("y")), "b")
    edges = ends.where("x != y").select("x", "y")
    edges = saved(edges.union(edges.select("y", "x")).distinct(), "links")
    nodes = edges.select(F.col("x").alias("node"), F.col("x").alias("root")).distinct()
    while not edges.isEmpty():
        least = edges.groupBy(F.col("x").alias("node")).agg(F.min("y").alias("near"))
        step = saved(least.select("node", F.least("node", "near").alias("next")), "steps")
        further = step.select(F.col("node").alias("next"), F.col("next").alias("beyond"))
        step = saved(step.join(further, "next", "left").select("node", F.coalesce("beyond", "next").alias("next")), "steps")
        moved = nodes.join(step.withColumnRenamed("node", "root"), "root", "left")
        nodes = saved(moved.select("node", F.coalesce("next", "root").alias("root")), "roots")
        mapped = edges.join(step.select(F.col("node").alias("x"), F.col("next").alias("x2")), "x")
        mapped = mapped.join(step.select(F.col("node").alias("y"), F.col("next").alias("y2")), "y")
        edges = saved(mapped.where("x2 != y2").select(F.col("x2").alias("x"), F.col("y2").alias("y")).distinct(), "links")
    renamed = labels.join(nodes.withColumnRenamed("node", "component"), "component", "left")
    return saved(renamed.select("doc_id", F.coalesce("root", "component").alias("component")), "components")


def _open(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Prefix rows of shingles that more than one component holds, with their components."""
    labelled = postings.join(labels, "doc_id")
    bounds = labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return labelled.join(bounds.where("low < high").select("shingle"), "shingle")


def follow_leaders(postings: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Each set compared with one leader: ``compare`` of (a: leader, b: set).

    The leader of a shingle is the set with the smallest share of shingles of its
    own; a set follows the leader that it meets most often.
    """
    open_lists = _open(postings, labels)
    purest = F.struct((F.col("held") / F.col("n")).alias("share"), (-F.col("doc_id")).alias("first"))
    leader = F.max_by(F.struct("doc_id", "n", "held", "component"), purest)
    pairs = open_lists.join(open_lists.groupBy("shingle").agg(leader.alias("leader")), "shingle")
    pairs = pairs.where("component != leader.component")
    counted = pairs.groupBy(F.col("doc_id").alias("b"), F.col("leader.doc_id").alias("a")).count()
    chosen = counted.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a"))
    lacking = F.array_except("a_shingles", "b_shingles")
    return saved(compare(chosen, sets, F.size("a_shingles").alias("led"), _sketch(lacking).alias("lacks")), "followers")


def _sketch(shingles: Column) -> Column:
    """Bits that ``shingles`` set. Sketches put together have at most one bit for each shingle of the union."""

    def word(k: int) -> Column:
        own = F.filter(shingles, lambda s: F.pmod(F.shiftright(s, 6), F.lit(SKETCH_WORDS)) == k)
        bit = lambda s: F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(F.lit(63)).cast("int"))
        return F.aggregate(own, F.lit(0).cast("long"), lambda bits, s: bits.bitwiseOR(bit(s)))

    return F.array(*(word(k) for k in range(SKETCH_WORDS)))


def candidates(postings: DataFrame, labels: DataFrame, followers: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in different components that share enough of their prefixes to be linked.

    Of two sets that follow one leader, what they share with it bounds their own
    overlap: at most the smaller share, at most the leader's shingles that neither
    lacks, and besides these the smaller number of other shingles. A set that
    follows none counts as its own leader.
    Sets of a shingle's most frequent component aren't paired with each other.
    """
    pivots = followers.select(F.col("b").alias("doc_id"), F.col("a").alias("pivot"), "overlap", "led", "lacks")
    rest = _open(postings, labels).join(pivots, "doc_id", "left").withColumns(
        {
            "pivot": F.coalesce("pivot", "doc_id"),
            "overlap": F.coalesce("overlap", "held"),
            "lacks": F.coalesce("lacks", F.array(*[F.lit(0).cast("long")] * SKETCH_WORDS)),
        }
    )
    main = rest.groupBy("shingle").agg(F.mode("component").alias("main"))
    rest = saved(rest.join(main, "shingle"), "open-prefixes")
    other = rest.select("shingle", *(F.col(name).alias(f"{name}_b") for name in rest.columns if name != "shingle"))
    apart = "component != component_b and (component_b = main or component < component_b)"
    shared = "least(held, held_b)"
    lacking = " + ".join(f"bit_count(lacks[{k}] | lacks_b[{k}])" for k in range(SKETCH_WORDS))
    inside = f"least(overlap, overlap_b, coalesce(led, led_b) - ({lacking}))"
    bound = f"{inside} + least(held - overlap, held_b - overlap_b)"
    most = f"if(pivot = pivot_b, least({bound}, {shared}), {shared})"
    pairs = rest.where("component != main").join(other, "shingle")
    pairs = pairs.where(f"{apart} and {most} * {100 + SIMILARITY} >= {SIMILARITY} * (n + n_b)")
    # Which of two sets is the main component's differs by shingle; all they share counts for one pair.
    ends = F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b")
    counted = pairs.groupBy(*ends).agg(
        F.count("*").alias("shared"), F.min(F.least("matches", "matches_b")).alias("needed")
    )
    return counted.where("shared >= needed").select("a", "b")


def link_sets(sets: DataFrame) -> DataFrame:
    """Component of each set (doc_id, n, shingles) that may be linked; sets left out are alone."""
    postings = saved(prefixes(sets), "prefixes")
    labels = saved(postings.select("doc_id", F.col("doc_id").alias("component")).distinct(), "components")
    followers = follow_leaders(postings, labels, sets)
    labels = connect(labels, followers.where("linked"))
    return connect(labels, compare(candidates(postings, labels, followers), sets).where("linked"))


def _copies(rows: DataFrame) -> DataFrame:
    """``rows`` once for each ``copy`` that a hot key is spread over."""
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))


def _copy_of(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SPREAD)).alias("copy")


def _group_sets(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Texts linked to nothing, the others, and the distinct sets of these (same, first, component).

    Texts and sets are told apart by numbers of their own, as a doc_id may be
    null or repeated. ``first`` is the smallest doc_id and row of a set.
    """
    held = saved(hold_shared(documents).withColumn("number", F.monotonically_increasing_id()), "shared-shingles")
    named = held.where("shingles is not null").withColumn(
        "same", F.coalesce("same", F.concat(F.lit("own "), F.col("number").cast("string")))
    )
    one = F.min(F.struct(F.col("number").alias("doc_id"), F.col("n_shingles").alias("n"), "shingles")).alias("set")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    sets = saved(named.groupBy("same").agg(one, first).select("same", "first", "set.*"), "distinct-sets")
    labels = link_sets(sets.select("doc_id", "n", "shingles"))
    components = sets.select("same", "first", "doc_id").join(labels, "doc_id", "left")
    components = components.select("same", "first", F.coalesce("component", "doc_id").alias("component"))
    return held.where("shingles is null"), named, components


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of each of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach, the text's own
    included; it is null if none of them has one. Different texts of one doc_id
    are grouped each for itself. Words are lower-cased and separated by ASCII
    white space. Null texts and texts without words have no shingles and are
    linked to nothing, not even to each other. Repeated rows are all returned.
    Other columns are ignored.
    """
    alone, named, components = _group_sets(documents)
    alone = alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    ids = components.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    components = components.select("same", "component", _copy_of("same")).join(_copies(ids), ["component", "copy"])
    members = named.select("doc_id", "n_shingles", "same", _copy_of("number"))
    linked = members.join(_copies(components.select("same", "component_id")), ["same", "copy"])
    return linked.select("doc_id", "n_shingles", "component_id").unionByName(alone)


def keep_first_of_groups(documents: DataFrame) -> DataFrame:
    """One of each group of near duplicates in ``documents``: that of the smallest doc_id, null being the largest.

    Rows of equal doc_id and text count as copies, also without words.
    """
    alone, _, components = _group_sets(documents)
    first = components.groupBy("component").agg(F.min("first").alias("first")).select("first.row")
    kept = saved(first.union(alone.select("row")).select(F.col("row").alias("_row")), "first-of-group")
    keyed = documents.withColumn("_row", _row_key()).join(kept, "_row", "left_semi")
    return keyed.dropDuplicates(["_row"]).select(*documents.columns)
