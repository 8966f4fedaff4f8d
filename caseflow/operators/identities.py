"""Persons behind variant identities: patients linked by birth date, surname and a shared contact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.normalize import alnum_upper, digits, email_key, name_key, non_blank


def identity_links(b: DataFrame, max_dist: int = 2) -> DataFrame:
    """Links (x, y) that connect all patients with one birth date, a close surname and one contact.

    Surnames are close when they sound equal and are at most ``max_dist`` edits
    apart. Patients of one surname are linked to the first of them, and only
    distinct surnames are compared, so a contact shared by many makes no pairs of
    all its patients.
    """
    contacts = F.array(
        F.struct(F.lit("phone").alias("kind"), digits("phone_preferred").alias("value")),
        F.struct(F.lit("email").alias("kind"), email_key("email_addr").alias("value")),
        F.struct(F.lit("address").alias("kind"), alnum_upper("addr1").alias("value")),
    )
    rows = b.filter("dob is not null").select("patient_id", "dob", name_key("lname").alias("name"), F.explode(contacts).alias("c"))
    rows = rows.filter(F.col("name").isNotNull() & non_blank(F.col("c.value"))).withColumn("sound", F.soundex("name"))
    block = ["dob", "sound", "c"]
    named = rows.groupBy(*block, "name").agg(F.min("patient_id").alias("first"))
    same = rows.join(named, [*block, "name"]).select(F.col("patient_id").alias("x"), F.col("first").alias("y"))
    other = named.select(*block, F.col("name").alias("other_name"), F.col("first").alias("other"))
    close = named.join(other, block).filter((F.col("name") < F.col("other_name")) & (F.levenshtein("name", "other_name") <= max_dist))
    return same.union(close.select("first", "other")).filter("x != y").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every node that ``links`` (x, y) name: the smallest node they reach.

    Each pass joins every group to the smallest one beside it and follows that
    one's own step, until no link is left between groups.
    """
    edges = links.union(links.select("y", "x")).distinct().checkpoint()
    roots = edges.select(F.col("x").alias("node"), F.col("x").alias("root")).distinct()
    while not edges.isEmpty():
        step = edges.groupBy("x").agg(F.min("y").alias("y")).select("x", F.least("x", "y").alias("to")).checkpoint()
        beyond = step.select(F.col("x").alias("to"), F.col("to").alias("further"))
        step = step.join(beyond, "to", "left").select("x", F.coalesce("further", "to").alias("to")).checkpoint()
        roots = roots.join(step.withColumnRenamed("x", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root")).checkpoint()
        ends = edges.join(step, "x").select(F.col("to").alias("from"), F.col("y").alias("x"))
        edges = ends.join(step, "x").select(F.col("from").alias("x"), F.col("to").alias("y")).filter("x != y").distinct().checkpoint()
    return roots


def resolve_identities(b: DataFrame) -> DataFrame:
    """The person behind each linked patient, and whether the person is enrolled twice in one drug.

    A person is named by the smallest patient id. Double enrollment means that two
    of its patients have eligibility windows for one drug that share a day. If any
    do, some window overlaps the latest-ending one before it and the two are of
    different patients, so one ordered pass finds it.
    """
    persons = connected(identity_links(b)).select(F.col("node").alias("patient_id"), F.col("root").alias("person_id"))
    cases = b.join(persons, "patient_id")
    totals = cases.groupBy("person_id").agg(
        F.count_distinct("patient_id").alias("person_patients"), F.count_distinct("case_id").alias("person_cases")
    )
    start, end = F.col("eligibility_start_date"), F.col("eligibility_end_date")
    windows = cases.filter((start <= end) & non_blank(F.trim("drug"))).select(
        "person_id", "patient_id", F.trim("drug").alias("drug"), start.alias("start"), end.alias("end")
    ).distinct()
    before = Window.partitionBy("person_id", "drug").orderBy("start", "end", "patient_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = windows.withColumn("last", F.max(F.struct("end", "patient_id")).over(before))
    twice = latest.filter("start <= last.end and patient_id != last.patient_id").select("person_id").distinct()
    marked = totals.join(twice.withColumn("double_enrolled", F.lit(True)), "person_id", "left")
    return persons.join(marked, "person_id").select(
        "patient_id", "person_id", "person_patients", "person_cases", F.coalesce("double_enrolled", F.lit(False)).alias("double_enrolled")
    )
