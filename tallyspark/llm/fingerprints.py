"""Merkle-tree fingerprints of documents, built from Spark SQL expressions only.

A text is cut, without losing a character, into sections (ended by an empty line),
paragraphs (ended by a line break) and leaves (up to 64 characters of one sentence).
Each parent's digest covers its children's digests. A fingerprint reads
``root:leaf,leaf;leaf|leaf``: commas part leaves, semicolons paragraphs, bars sections.
Equal roots mean equal texts; branches that differ show where an edit lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import in_ordered_parts, read_documents

LEAF = r"[^.!?]{1,64}[.!?]*|[.!?]+"
SHOWN = 8  # hex digits of a leaf's digest that a fingerprint shows


def _digests(text: Column) -> Column:
    """MD5 of every leaf, nested by section and paragraph."""
    return F.transform(
        F.split(text, r"(?<=\n\n)"),
        lambda section: F.transform(
            F.split(section, r"(?<=\n)"),
            lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(LEAF), F.lit(0)), F.md5)))


def with_fingerprint(rows: DataFrame, text: str, out: str) -> DataFrame:
    """Append ``out``, the fingerprint of column ``text``; a null text counts as empty."""
    tree = f"_{out}_tree"
    digests = rows.withColumn(tree, _digests(F.coalesce(F.col(text), F.lit(""))))
    root = F.sha2(F.array_join(F.transform(tree, lambda section: F.md5(F.array_join(
        F.transform(section, lambda paragraph: F.md5(F.array_join(paragraph, ""))), ""))), ""), 256)
    leaves = F.array_join(F.transform(tree, lambda section: F.array_join(
        F.transform(section, lambda paragraph: F.array_join(
            F.transform(paragraph, lambda leaf: F.substring(leaf, 1, SHOWN)), ",")), ";")), "|")
    return digests.withColumn(out, F.concat(root, F.lit(":"), leaves)).drop(tree)


def _leaves(fingerprint: Column) -> Column:
    return F.array_remove(F.array_distinct(
        F.split(F.substring_index(fingerprint, ":", -1), "[,;|]")), "")


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct leaves that two fingerprints have in common, from 0 to 1: twice the
    common leaves over the sum of both. Equal fingerprints give 1."""
    a, b = _leaves(left), _leaves(right)
    total = F.size(a) + F.size(b)
    return F.when(left == right, F.lit(1.0)).when(total == 0, F.lit(0.0)).otherwise(
        2.0 * F.size(F.array_intersect(a, b)) / total)


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Positions (from 0) of the paragraphs of ``left`` that ``right`` lacks: where an edit lies."""
    paragraphs = lambda f: F.split(F.substring_index(f, ":", -1), "[;|]")
    others = paragraphs(right)
    return F.filter(
        F.transform(paragraphs(left), lambda p, i: F.when(~F.array_contains(others, p), i)),
        lambda i: i.isNotNull())


def _following(ids: DataFrame) -> DataFrame:
    """Each distinct doc_id with the one before it, in a ring, and how many characters that one
    takes from its follower."""
    placed = in_ordered_parts(ids.groupBy("doc_id").agg(F.max("half").alias("half")), "doc_id")
    inside = Window.partitionBy("_part").orderBy("doc_id")
    ends = placed.groupBy("_part").agg(F.max_by(F.struct("doc_id", "half"), "doc_id").alias("end"))
    across = Window.orderBy("_part")  # one row per part
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = ends.select("_part", F.coalesce(F.lag("end").over(across), F.last("end").over(everything)).alias("end"))
    previous = F.coalesce(F.lag(F.struct("doc_id", "half")).over(inside), F.col("end"))
    return placed.join(before, "_part").withColumn("previous", previous).select(
        "doc_id", F.col("previous.doc_id").alias("previous_id"), F.col("previous.half").alias("taken"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited text, and tell how alike the fingerprints are.

    The edited text keeps the first half of a document and continues with the beginning of
    the next one by doc_id; the last is followed by the first. Null texts count as empty, rows
    without doc_id are left out, and where a doc_id repeats, the smallest text follows its
    predecessor. Other columns are ignored. An empty table gives an empty result.

    Text is shuffled by doc_id once, and only the characters that an edit takes travel again.
    """
    docs = documents.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    order = _following(docs.select("doc_id", half.alias("half")))
    handed = with_fingerprint(docs.join(order, "doc_id", "left"), "text", "next_fingerprint")
    handed = handed.select(F.col("previous_id").alias("doc_id"), F.struct(
        F.expr("left(text, taken)").alias("head"), "next_fingerprint").alias("next"))
    handed = handed.groupBy("doc_id").agg(F.min("next").alias("next"))
    rows = docs.join(handed, "doc_id", "left").select(
        "doc_id", "text", F.length("text").cast("long").alias("n_chars"), F.col("next.next_fingerprint"),
        F.concat(F.expr("left(text, length(text) - length(text) div 2)"),
                 F.expr("left(next.head, int(length(text) div 2))")).alias("edited"))
    rows = with_fingerprint(with_fingerprint(rows, "text", "fingerprint"), "edited", "edited_fingerprint")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def run_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(read_documents(spark, data_dir))
