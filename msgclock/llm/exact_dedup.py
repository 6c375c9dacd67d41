"""Keep one of each group of equal texts, however many copies one text has.

Texts are equal when they are so after every run of white space is replaced by
one space; they are compared by SHA-256.  A Misra-Gries sketch over all digests
finds every one that holds more than about one row in 500.  Their winners, the
rows that stay, are made exact by counting, and go to all tasks: copies of a
frequent text are then dropped where they are read.  The other digests are
shuffled, and none of them is large.

* A null text counts as empty; empty texts are copies of each other.
* The row with the smallest doc_id stays.  A row without doc_id stays only
  where no copy has one, and of rows alike in text and doc_id one stays.
* All columns can be kept; ``keep_id``, ``group_size``, ``kept`` and
  ``text_sha256`` of the input are replaced in the marked rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgclock.session import cut_lineage
from msgclock.sources.tables import read_table

# Digests that one sketch follows, and the most that can be sent to every task.
TRACKED_DIGESTS = 3000
SENT_WINNERS = 1000
# Sketches are joined in so many groups before they meet in one task.
SKETCH_GROUPS = 64
VERDICT = ("keep_id", "group_size", "kept", "text_sha256")


def text_digest(text: str = "text") -> F.Column:
    """SHA-256 of a text with every run of white space replaced by one space."""
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(plain, 256)


def frequent_digests(rows: DataFrame) -> DataFrame:
    """(digest): at most ``SENT_WINNERS`` rows, every digest of over one row in 500 among them."""
    sketches = (rows.groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)))
                .agg(F.expr(f"approx_top_k_accumulate(digest, {TRACKED_DIGESTS})").alias("sketch")))
    # grouped, so that a table without rows has no sketch
    top = sketches.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED_DIGESTS})").alias("sketch"))
    return top.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {SENT_WINNERS})")).alias("found")) \
        .select(F.col("found.item").alias("digest"))


def mark_exact_copies(docs: DataFrame, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Each row's ``columns`` and verdict: keep_id (doc_id of the row that stays of its
    group), group_size, kept, and text_sha256 of the text as compared."""
    # the wanted columns travel as one, whatever they are called
    own = F.struct(*[F.col(f"`{c}`") for c in columns if c.lower() not in VERDICT]).alias("doc")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = cut_lineage(docs.select(own, place.alias("place"), text_digest().alias("digest")))

    winner = [F.min("place").alias("first"), F.count("*").alias("size")]
    winners = F.broadcast(cut_lineage(  # at most SENT_WINNERS rows
        rows.join(F.broadcast(frequent_digests(rows)), "digest").groupBy("digest").agg(*winner)))
    same_text = Window.partitionBy("digest")
    frequent = rows.join(winners, "digest")
    others = rows.join(winners, "digest", "left_anti").select(
        "digest", "doc", "place", *[f.over(same_text).alias(n) for f, n in zip(
            (F.min("place"), F.count("*")), ("first", "size"))])
    return frequent.unionByName(others).select(
        "doc.*", F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("place.row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without repeated texts: one row of each group, with all its columns."""
    inner = [f"c{i}" for i in range(len(docs.columns))]  # so that no column is taken for a verdict
    named = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, inner)], "doc_id", "text")
    return mark_exact_copies(named, inner).where("kept").select(
        *[F.col(n).alias(c) for c, n in zip(docs.columns, inner)])


def exact_copies_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return mark_exact_copies(read_table(spark, sf_dir, "documents"))


# The same verdicts in plain SQL; rows alike in text and doc_id don't occur in it.
EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept, text_sha256
FROM (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW same_text AS (PARTITION BY text_sha256)
"""
