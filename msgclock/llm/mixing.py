"""Interleave sources so that every stretch of the corpus has the target weights.

Each source's documents, in a random but fixed order, form blocks.  As in Pfair
scheduling, block k of a source with share w may not stand before place k / w
and must stand before place (k + 1) / w; of the blocks that may stand at a
place, the one with the earliest deadline does.  So at every place each source
has had its share to within one block.

The weights are whole ticks of a period, so the order of one period repeats,
and a document's place follows from its number within its source.  When a source
has run out, the order is made anew for those left, in their old proportions.

* Nothing is dropped or repeated.  A null source is a source of its own.
* A source without a weight, or with one near 0, gets one tick a period.
* Rows alike in doc_id and text follow each other in any order.
* All columns are kept; a column named ``mix_position`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgclock.operators.broadcast import checked_broadcast
from msgclock.session import cut_lineage
from msgclock.sources.tables import read_table

BLOCK_ROWS = 16
PERIOD_TICKS = 1000
# The order of a period is made for all sources together.
MAX_SOURCES = 1000
# Documents numbered in one task; a larger source is numbered in several.
RUN_ROWS = 20_000
# Without given weights a source's is its size to this power, which lifts small sources.
SIZE_POWER = 0.7


def period_order(ticks: Column) -> Column:
    """The order of one period, from an array of each source's ticks.

    An array with one struct for each place: the index of the source whose block
    stands there, and the number of that block within the period."""
    places = F.aggregate(ticks, F.lit(0), lambda total, x: total + x)

    def next_place(state: Column, place: Column) -> Column:
        open_blocks = F.transform(state["done"], lambda k, i: F.struct(
            F.ceil((k + 1) * places / F.get(ticks, i)).alias("deadline"), i.alias("source"), k.alias("block"),
            ((k < F.get(ticks, i)) & (F.floor(k * places / F.get(ticks, i)) <= place)).alias("released")))
        chosen = F.array_min(F.filter(open_blocks, lambda b: b["released"]))
        order = F.concat(state["order"], F.array(F.struct(
            chosen["source"].alias("source"), chosen["block"].alias("block"))))
        done = F.transform(state["done"], lambda k, i: k + F.when(i == chosen["source"], 1).otherwise(0))
        return F.struct(done.alias("done"), order.alias("order"))

    start = F.struct(F.transform(ticks, lambda _: F.lit(0)).alias("done"),
                     F.expr("cast(array() as array<struct<source: int, block: int>>)").alias("order"))
    return F.aggregate(F.sequence(F.lit(0), places - 1), start, next_place, lambda state: state["order"])


def source_shares(docs: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """One row per source: its rows, ticks in a period, and the periods it lasts."""
    weight = F.pow("rows", F.lit(SIZE_POWER))
    if weights is not None:
        pairs = [F.lit(x) for name, w in weights.items() for x in (name, float(w))]
        weight = F.coalesce(F.try_element_at(F.create_map(*pairs), "name"), F.lit(0.0)) if pairs else F.lit(0.0)
    everything = Window.partitionBy(F.lit(0))
    return (docs.groupBy(F.col("source").cast("string").alias("name")).agg(F.count("*").alias("rows"))
            .withColumn("weight", weight)
            .withColumn("total", F.sum("weight").over(everything))
            .withColumn("ticks", F.when(F.col("total") > 0, F.greatest(
                F.lit(1), F.round(F.col("weight") * PERIOD_TICKS / F.col("total")).cast("int"))).otherwise(1))
            .withColumn("periods", F.ceil(F.ceil(F.col("rows") / BLOCK_ROWS) / F.col("ticks")))
            .select("name", "rows", "ticks", "periods"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The documents with ``mix_position``: sorted by it, they have the target weights.

    Positions are distinct but for equal rows, and leave gaps."""
    shares = cut_lineage(source_shares(docs, weights))
    if (found := shares.count()) > MAX_SOURCES:
        raise ValueError(f"{found} sources; at most {MAX_SOURCES} can be mixed, so join small ones first")
    # one row for each stretch of periods that the same sources last
    stretches = (
        shares.groupBy().agg(F.array_sort(F.collect_list(F.struct("name", "ticks", "periods"))).alias("all"))
        .select("all", F.array_sort(F.array_distinct(F.col("all.periods"))).alias("ends"))
        .select("all", "ends", F.posexplode("ends").alias("k", "until"))
        .select(F.when(F.col("k") == 0, 0).otherwise(F.get("ends", F.col("k") - 1)).alias("since"), "until",
                F.filter("all", lambda s: s["periods"] >= F.col("until")).alias("active")))
    places = checked_broadcast(
        stretches.select("since", "until", "active", F.posexplode(period_order(F.col("active.ticks"))).alias("place", "slot"))
        .select("since", "until", "place", F.col("slot.block").alias("block"),
                F.get("active", F.col("slot.source"))["name"].alias("source")))

    # the document travels as one column, whatever its columns are called
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "mix_position"]
    placed = docs.select(
        F.struct(*own).alias("doc"), F.col("source").cast("string").alias("name"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).alias("order"))
    share = F.broadcast(shares.select(  # at most MAX_SOURCES rows
        F.col("name").alias("source"), "ticks", F.ceil(F.col("rows") / RUN_ROWS).alias("runs")))
    # the order has 62 bits, and a run is a range of it
    placed = placed.join(share, F.col("name").eqNullSafe(F.col("source"))).select(
        "doc", "name", "order", "ticks", F.floor(F.col("order") / F.lit(float(1 << 62)) * F.col("runs")).alias("run"))
    before = placed.groupBy("name", "run").agg(F.count("*").alias("rows"))
    before = checked_broadcast(before.select(
        F.col("name").alias("source"), F.col("run").alias("of_run"),
        (F.sum("rows").over(Window.partitionBy("name").orderBy("run")) - F.col("rows")).alias("before")))
    row = F.row_number().over(Window.partitionBy("name", "run").orderBy("order")) - 1
    block = F.floor(F.col("row") / BLOCK_ROWS)
    numbered = (placed.withColumn("row", row)
                .join(before, F.col("name").eqNullSafe(F.col("source")) & (F.col("run") == F.col("of_run")))
                .withColumn("row", F.col("row") + F.col("before"))
                .select("doc", "name", "row", F.floor(block / F.col("ticks")).alias("period"),
                        F.pmod(block, F.col("ticks")).alias("nth")))
    longest = PERIOD_TICKS + 2 * MAX_SOURCES  # rounding and single ticks can lengthen a period
    position = (F.col("period") * longest + F.col("place")) * BLOCK_ROWS + F.pmod("row", F.lit(BLOCK_ROWS))
    return numbered.join(
        places, F.col("name").eqNullSafe(F.col("source")) & (F.col("nth") == F.col("block"))
        & (F.col("period") >= F.col("since")) & (F.col("period") < F.col("until"))
    ).select("doc.*", position.alias("mix_position"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place in a mix of the corpus that lifts small sources."""
    return mix_sources(read_table(spark, sf_dir, "documents")).select("doc_id", "source", "mix_position")
