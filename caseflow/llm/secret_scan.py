"""Secret scanning of versioned texts with a ledger of scanned contents.

Texts are content-addressed: equal texts, wherever and whenever they occur, are
one blob. A ledger table records which blobs each version of the rules has
scanned and what it found. A run scans only blobs without an entry for the
current rules, appends them, and joins the findings back to all paths that hold
them. Everything runs in built-in SQL functions.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.storage import new_folder


class Rule(NamedTuple):
    """Matches of ``pattern``, leftmost first and not overlapping, whose ``group`` has ``least`` characters or more.

    ``hint`` is a literal that lies in every match, or empty.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hint: str = ""


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    # A run of 24 or more is found whole, so shorter runs need not be listed first.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

#: A key from its BEGIN line to its END line. Where that is missing: to the end of the base64 lines, which may
#: be quoted, indented, joined by a written-out \n, or all on one line if they are long.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----))*+-{5,}END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])++(?:Proc-Type|DEK-Info):[^\n\\]*+)*+"
    r"(?:(?:[\s\"'`,;>#*|-]|\\[nrt\"])*+[A-Za-z0-9+/=]{20,}+"
    r"|[\x20\t\"'`,;+]*+(?:\\?\r?\n|(?:\\r)?\\n)[\x20\t\"'`>#*|-]*+[A-Za-z0-9+/=]++(?=[\x20\t\r\"'`,;+]*+(?:\n|\\[nr]|\z)))*+)"
)
RULES = BASE_RULES + (
    Rule("private_key", _PRIVATE_KEY, 0, 1, "-----BEGIN"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40, "gh"),
)

#: Copies of each finding that the join back is spread over, so that a text on very many paths isn't one task.
SPREAD = 16


def rule_version(rules: tuple[Rule, ...]) -> str:
    """Identifies a set of rules; any change to one gives another version, under which all blobs are unseen."""
    return hashlib.sha256(repr([tuple(rule) for rule in rules]).encode()).hexdigest()[:16]


def blob_id(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """Per match: characters since the match before, of the match, and of its group."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    sizes = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part: F.struct(
            F.lit(number).alias("rule"),
            F.char_length(part["gap"]).alias("gap"),
            F.char_length(part["whole"]).alias("size"),
            (F.char_length(part["value"]) >= rule.least).alias("kept"),
        ),
    )
    found = text.rlike(rule.pattern)
    return F.when(text.contains(rule.hint) & found if rule.hint else found, sizes).otherwise(F.array())


def find_spans(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings of each row of ``blobs`` (blob, text; no blob twice): spans of kind, start and end in characters."""
    matches = F.concat(*[_matches(F.col("text"), k, rule) for k, rule in enumerate(rules)])
    listed = blobs.select("blob", F.posexplode_outer(matches).alias("nth", "match")).select("blob", "nth", "match.*")
    within = Window.partitionBy("blob", "rule").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(within)
    span = F.struct((end - F.col("size")).cast("long").alias("start"), "rule", end.cast("long").alias("end"))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    ordered = listed.withColumn("span", F.when(F.col("kept"), span))
    return ordered.groupBy("blob").agg(
        F.transform(
            F.sort_array(F.collect_list("span")),
            lambda span: F.struct(kinds[span["rule"]].alias("kind"), span["start"].alias("start"), span["end"].alias("end")),
        ).alias("spans")
    )


def scan(documents: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with the secrets found in their ``text``.

    Rows may be any versions at any paths; a column ``spans`` is added (one of
    that name is replaced), an array of (kind, start, end) by start and then by
    the order of ``rules``, in characters, the end exclusive. Null texts count
    as empty and have no spans; repeated rows stay. ``ledger`` is the folder of
    the ledger table, made if it doesn't exist; without one, a new ledger is
    kept for this run alone. An interrupted run has no entry in the ledger, so
    the next one scans its blobs again.
    """
    spark = documents.sparkSession
    version = rule_version(rules)
    ledger = ledger or new_folder(spark, "secret-ledger")
    schema = "blob binary, spans array<struct<kind:string,start:long,end:long>>, rule_version string"
    entries = spark.createDataFrame([], schema)
    entries.write.mode("append").parquet(ledger)

    texts = documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blobs = texts.select(blob_id(F.col("text")).alias("blob"), "text").dropDuplicates(["blob"])
    entries = spark.read.schema(schema).parquet(ledger).where(F.col("rule_version") == version)
    unseen = blobs.join(entries.select("blob"), "blob", "left_anti")
    find_spans(unseen, rules).withColumn("rule_version", F.lit(version)).write.mode("append").parquet(ledger)

    entries = spark.read.schema(schema).parquet(ledger).where(F.col("rule_version") == version)
    found = entries.where(F.size("spans") > 0).dropDuplicates(["blob"])
    copies = found.select(
        F.col("blob").alias("_blob"), "spans", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_copy")
    )
    kept = documents.drop("spans")
    keyed = kept.withColumn("_blob", blob_id(F.col("text").cast("string"))).withColumn(
        "_copy", (F.rand(0) * SPREAD).cast("int")
    )
    joined = keyed.join(copies, ["_blob", "_copy"], "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<kind:string,start:long,end:long>>"))
    return joined.select(*[kept[f"`{name}`"] for name in kept.columns], spans.alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch covered by ``spans`` (by start) replaced by ``mark``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        after = F.struct(F.concat(state["done"], before, F.lit(mark)).alias("done"), span["end"].alias("at"))
        longer = F.struct(state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at"))
        return F.when(span["start"] >= state["at"], after).otherwise(longer)

    rest = lambda state: F.concat(state["done"], F.substr(text, (state["at"] + 1).cast("int")))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
