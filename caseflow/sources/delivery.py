"""Delivered tab-separated extract files, parsed into records with Spark.

A delivery arrives as physical lines ``(file_name, line_no, line)``. A field
that starts with a double quote runs to its closing quote and may hold tabs and
newlines (inner quotes are doubled), so one record can span lines. Whether a
line starts inside a quoted field follows from the lines before it in its file.
To keep a very large file from landing in one task, this is worked out in blocks
of ``block_lines`` lines: each block's lines are windowed on their own, and only
the small per-block summaries are scanned in order per file. Every block is
counted for both ways it may begin, so one pass over the lines is enough.

The header line names the columns (display names cleaned to snake case); each
declared column is taken from the field at its header position, so column order
may differ between files. Values stay text: this is the all-text staging schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared all-text staging schema of a delivered record, in delivery order.
RECORD_FIELDS = [
    "case_id",
    "patient_id",
    "external_source",
    "drug",
    "case_sub_status",
    "file_receipt_date_time",
    "case_determination_date",
    "eligibility_start_date",
    "eligibility_end_date",
    "last_ship_date",
    "dob",
    "fname",
    "lname",
    "addr1",
    "addr_state",
    "addr_zip",
    "phone_preferred",
    "email_addr",
    "md_npi",
    "patient_fpl_reported",
    "patient_fpl_validated",
    "patient_household_size_reported",
]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("record_no", T.IntegerType()),
    ]
    + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
)

# One field after its tab: a quoted value (doubled inner quotes, may hold tabs
# and newlines) ending at a tab or the end of the record, or else any run of
# non-tabs. Records are matched with a tab in front, so no match is empty.
_FIELD = r'\t("(?:[^"]|"")*+"(?=\t|\z)|[^\t]*+)'
_QUOTED = r'^"(?:[^"]|"")*+"\z'
_NAME_TOKENS = r"_([0-9]{8})_([0-9]{8})(?=[_.]|\z)"
RESEND_SUFFIX = "_resend"


def batch_id_of(file_name: Column) -> Column:
    """The 8-digit batch token after the 8-digit delivery date in a file name."""
    return F.nullif(F.regexp_extract(file_name, _NAME_TOKENS, 2), F.lit(""))


def delivery_date_of(file_name: Column) -> Column:
    return F.try_to_date(F.nullif(F.regexp_extract(file_name, _NAME_TOKENS, 1), F.lit("")), "yyyyMMdd")


def vendor_of(file_name: Column) -> Column:
    """The hub code: the third underscore-separated token of the file name."""
    return F.split(file_name, "_").getItem(2)


def clean_name(c: Column) -> Column:
    """Display name to column name: lower case, non-alphanumeric runs to one '_', no outer '_'."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_"), "^_+|_+$", "")


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


#: The rest of a quoted field up to its closing quote; whole fields; and a quoted field that stays open.
_QUOTED_REST = r'[^"]*+(?:""[^"]*+)*+'
_WHOLE_FIELDS = rf'(?:\t(?:"{_QUOTED_REST}"[^\t]*+|[^"\t][^\t]*+|(?=\t|\z)))*+'
_OPEN_FIELD = rf'\t"{_QUOTED_REST}\z'


def _quote_effect(line: Column) -> tuple[Column, Column]:
    """Whether a line ends inside a quoted field, if it starts outside one and if it starts inside one.

    Only a quote at the start of a field opens it; quotes elsewhere are text.
    """
    outside = F.concat(F.lit("\t"), line).rlike(rf"\A{_WHOLE_FIELDS}{_OPEN_FIELD}")
    inside = line.rlike(rf'\A{_QUOTED_REST}(?:\z|"[^\t]*+{_WHOLE_FIELDS}{_OPEN_FIELD})')
    return outside.alias("from_outside"), inside.alias("from_inside")


def _quoted_before(rows: DataFrame, window: WindowSpec, name: str) -> DataFrame:
    """Add ``name``0 and ``name``1: whether a row begins inside a quoted field, if the first does not or does.

    A row either settles the state, leaves it or turns it over, so the state is
    the last settled one turned over as often as rows since then do so.
    """
    prior = window.rowsBetween(Window.unboundedPreceding, -1)
    upto = window.rowsBetween(Window.unboundedPreceding, 0)
    settles = F.col("from_outside") == F.col("from_inside")
    turns = F.sum((F.col("from_outside") & ~F.col("from_inside")).cast("int"))
    rows = rows.withColumn("_turns", turns.over(upto))
    settled = F.when(settles, F.struct(F.col("from_outside").cast("int").alias("state"), F.col("_turns").alias("turns")))
    rows = rows.withColumn("_settled", F.last(settled, ignorenulls=True).over(prior))
    rows = rows.withColumn("_turns", F.coalesce(F.lag("_turns").over(window), F.lit(0)))
    for first in (0, 1):
        state = F.coalesce(F.col("_settled.state"), F.lit(first)) + F.col("_turns") - F.coalesce("_settled.turns", F.lit(0))
        rows = rows.withColumn(f"{name}{first}", state % 2 == 1)
    return rows.drop("_turns", "_settled")


def assemble_records(lines: DataFrame, block_lines: int = 4096) -> DataFrame:
    """Group physical lines into records.

    Returns one row per record: ``file_name``, ``record_idx`` (1 = the header),
    ``first_line``, ``n_lines``, ``is_last`` (the record holds the file's last
    line) and ``text`` (its lines joined by newlines, carriage returns removed).
    """
    ln = lines.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        _strip_cr(F.col("line")).alias("line"),
    ).withColumn("blk", ((F.col("line_no") - 1) / F.lit(block_lines)).cast("bigint"))
    # Dealt out before the quotes are read, as a file stored in one piece is read by one task.
    ln = ln.repartition("file_name", "blk").select("*", *_quote_effect(F.col("line")))
    in_block = Window.partitionBy("file_name", "blk").orderBy("line_no")
    ln = _quoted_before(ln, in_block, "before")
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    # Records begun so far in the block, if it starts outside a quoted field and if it starts inside one.
    ln = ln.withColumn("c0", F.sum(F.when(F.col("before0"), 0).otherwise(1)).over(upto))
    ln = ln.withColumn("c1", F.sum(F.when(F.col("before1"), 0).otherwise(1)).over(upto))

    after = lambda start: F.when(F.col(f"before{start}"), F.col("from_inside")).otherwise(F.col("from_outside"))
    blocks = ln.groupBy("file_name", "blk").agg(
        F.max_by(after(0), "line_no").alias("from_outside"),
        F.max_by(after(1), "line_no").alias("from_inside"),
        F.max("c0").alias("s0"),
        F.max("c1").alias("s1"),
        F.max("line_no").alias("blk_last"),
    )
    by_block = Window.partitionBy("file_name").orderBy("blk")
    prior = by_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = _quoted_before(blocks, by_block, "inc").withColumn("inc", F.col("inc0"))
    blocks = blocks.withColumn("starts", F.when(F.col("inc"), F.col("s1")).otherwise(F.col("s0")))
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("starts").over(prior), F.lit(0)))
    blocks = blocks.withColumn("last_line", F.max("blk_last").over(Window.partitionBy("file_name"))).select(
        "file_name", "blk", "inc", "offset", "last_line"
    )

    j = ln.join(blocks, ["file_name", "blk"])
    starts_here = ~F.when(F.col("inc"), F.col("before1")).otherwise(F.col("before0"))
    idx = F.col("offset") + F.when(F.col("inc"), F.col("c1")).otherwise(F.col("c0"))
    per_line = j.select("file_name", "line_no", "line", "last_line", starts_here.alias("starts"), idx.alias("record_idx"))
    return (
        per_line.groupBy("file_name", "record_idx")
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("end_line"),
            F.max("last_line").alias("last_line"),
            F.count(F.lit(1)).alias("n_lines"),
            F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"),
        )
        .select(
            "file_name",
            "record_idx",
            "first_line",
            "n_lines",
            (F.col("end_line") == F.col("last_line")).alias("is_last"),
            F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("text"),
        )
    )


def split_fields(text: Column) -> Column:
    """Raw tokens of a record: quoted tokens keep their quotes."""
    return F.regexp_extract_all(F.concat(F.lit("\t"), text), F.lit(_FIELD), 1)


def _unquote_expr(token: Column) -> Column:
    inner = F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), '""', '"')
    return F.when(token.rlike(_QUOTED), inner).when(token == F.lit(""), F.lit(None).cast("string")).otherwise(token)


def tokenize_records(records: DataFrame) -> DataFrame:
    """Records with their token arrays and their file's header tokens attached."""
    toks = records.withColumn("tokens", split_fields(F.col("text")))
    headers = toks.filter(F.col("record_idx") == 1).select(
        "file_name",
        F.col("tokens").alias("header_tokens"),
        F.transform("tokens", lambda t: clean_name(_unquote_expr(t))).alias("header_names"),
    )
    # Position of each declared field in the file's header (0 when absent), once per file.
    headers = headers.withColumn(
        "positions", F.array(*[F.array_position("header_names", F.lit(f)).cast("int") for f in RECORD_FIELDS])
    )
    # One row per file, so the records stay where they are.
    return toks.join(F.broadcast(headers), "file_name", "left")


def classify_records(records: DataFrame) -> DataFrame:
    """Every record after the header with its ``record_no`` and a quarantine ``reason`` (NULL when well formed).

    The empty last line of a file is no record. Reasons: ``wrong_field_count``,
    ``repeated_header``.
    """
    t = tokenize_records(records)
    body = t.filter((F.col("record_idx") > 1) & ~(F.col("is_last") & (F.col("text") == F.lit("")) & (F.col("n_lines") == 1)))
    reason = (
        F.when(F.col("tokens") == F.col("header_tokens"), F.lit("repeated_header"))
        .when(F.size("tokens") != F.size("header_tokens"), F.lit("wrong_field_count"))
    )
    return body.select(
        "file_name",
        batch_id_of(F.col("file_name")).alias("batch_id"),
        delivery_date_of(F.col("file_name")).alias("delivery_date"),
        (F.col("record_idx") - 1).cast("int").alias("record_no"),
        "first_line",
        "tokens",
        "header_names",
        "positions",
        F.size("tokens").alias("field_count"),
        F.size("header_tokens").alias("header_field_count"),
        reason.alias("reason"),
    )


def _fields() -> list[Column]:
    """The declared fields of a record, picked by header position from its unquoted values.

    Values are unquoted once per record (one ``transform``), and positions come
    from the header, so each field is a plain array lookup; this keeps the
    projection small enough for whole-stage code generation.
    """
    vals = F.col("vals")
    out = []
    for i, f in enumerate(RECORD_FIELDS):
        pos = F.col("positions").getItem(i)
        out.append(F.when(pos > 0, F.try_element_at(vals, pos)).cast("string").alias(f))
    return out


def parse_records(lines: DataFrame, block_lines: int = 4096) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine): well-formed records under the declared all-text schema, and the rest.

    Quarantine rows hold the file, record number, reason and field counts, never
    record values.
    """
    c = classify_records(assemble_records(lines, block_lines))
    good = (
        c.filter(F.col("reason").isNull())
        .withColumn("vals", F.transform("tokens", _unquote_expr))
        .select("file_name", "batch_id", "delivery_date", "record_no", *_fields())
    )
    bad = c.filter(F.col("reason").isNotNull()).select(
        "file_name", "batch_id", "record_no", "first_line", "reason", "field_count", "header_field_count"
    )
    return good, bad


def sorted_records(lines: DataFrame, block_lines: int = 4096, details: tuple[str, ...] = ()) -> DataFrame:
    """All records in one pass: those of ``parse_records``, and the malformed ones with a ``reason`` and no fields.

    ``details`` names further columns of ``classify_records`` to keep.
    """
    c = classify_records(assemble_records(lines, block_lines))
    well_formed = F.when(F.col("reason").isNull(), F.transform("tokens", _unquote_expr))
    keys = ["file_name", "batch_id", "delivery_date", "record_no", "reason"]
    return c.withColumn("vals", well_formed).select(*keys, *details, *_fields())


def source_record_count(lines: DataFrame, block_lines: int = 4096) -> DataFrame:
    """Per file: the original newline count, non-empty lines minus the header, and parsed records."""
    per_line = lines.groupBy("file_name").agg(
        (F.count(F.lit(1)) - 1).alias("reference_count"),
        (F.count_if(_strip_cr(F.col("line")) != F.lit("")) - 1).alias("line_count"),
    )
    recs = assemble_records(lines, block_lines)
    counted = recs.filter(
        (F.col("record_idx") > 1) & ~(F.col("is_last") & (F.col("text") == F.lit("")) & (F.col("n_lines") == 1))
    ).groupBy("file_name").agg(F.count(F.lit(1)).alias("record_count"))
    return per_line.join(counted, "file_name", "left").select(
        "file_name",
        batch_id_of(F.col("file_name")).alias("batch_id"),
        F.col("reference_count").cast("bigint"),
        F.col("line_count").cast("bigint"),
        F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
    )


def reconcile_stage_counts(counts: DataFrame, records: DataFrame) -> DataFrame:
    """Per file: source records versus staged (well-formed) records; ``matched`` when equal."""
    staged = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("stage_count"))
    return counts.join(staged, "file_name", "left").select(
        "file_name",
        "batch_id",
        F.col("record_count").alias("source_count"),
        F.coalesce(F.col("stage_count"), F.lit(0)).cast("bigint").alias("stage_count"),
        (F.col("record_count") == F.coalesce(F.col("stage_count"), F.lit(0))).alias("matched"),
    )


def staged_records(records: DataFrame, file_names: DataFrame) -> DataFrame:
    """Records of every file, except a file superseded by a ``<name>_resend`` twin.

    ``file_names`` lists every delivered file (a resend counts even when none of
    its records is well formed).
    """
    names = file_names.select("file_name").distinct()
    resent = names.filter(F.col("file_name").contains(RESEND_SUFFIX)).select(
        F.regexp_replace("file_name", RESEND_SUFFIX + r"(?=\.[^.]*\z|\z)", "").alias("file_name")
    )
    return records.join(F.broadcast(resent), "file_name", "left_anti")


def clean_column_name(name: str) -> str:
    """Python form of :func:`clean_name`, for header names read on the driver."""
    import re

    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", name.lower()))


def standardize_delivery(spark, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read delivered .tsv files in any supported encoding as text columns under cleaned names.

    Spark's CSV reader decodes the bytes (``encoding``, e.g. ISO-8859-1 or UTF-16),
    so the result is UTF-8 text; every column stays a string (nothing is
    inferred). Display names are cleaned to snake case; two names that clean to
    the same column are rejected. Empty unquoted fields are NULL.
    """
    raw = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("inferSchema", False)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    names = [clean_column_name(c) for c in raw.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"header names collide after cleaning: {dupes}")
    return raw.toDF(*names)
