"""Records of delimited text whose quoted fields run over several lines.

Whether a line starts inside a quoted field depends on all lines before it, yet no task reads a
whole file: what a line does to that state can be combined without knowing it. Lines are combined
block by block, then the blocks of each file, which gives every block the state it starts in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines that one task takes in order.
BLOCK_LINES = 100_000


def ends_open(line: Column, sep: Column) -> Column:
    """Whether a line that starts outside quotes ends within a quoted field."""
    text = r'[^"]*+(?:""[^"]*+)*+'
    rest = F.concat(F.lit(r"[^\Q"), sep, F.lit(r"\E]*+"))
    field = F.concat(F.lit(f'(?:"{text}"'), rest, F.lit(r'|(?!")'), rest, F.lit(")"))
    return F.regexp_like(line, F.concat(F.lit(r"\A(?:"), field, F.lit(r"\Q"), sep, F.lit(rf'\E)*+"{text}\z')))


def _combined(df: DataFrame, group: list[str], order: str) -> DataFrame:
    """Adds `then`: what all rows of `group` up to this one do to the state together.

    Each row has `sets` (the state it leaves in any case, else null) and `flips` (0 or 1,
    whether it turns the state around). `then` has the same two fields.
    """
    until = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("flipped", F.sum("flips").over(until))
    last = F.last(F.when(F.col("sets").isNotNull(), F.struct("sets", "flipped")), True).over(until)
    turns = (F.col("flipped") - F.coalesce("last.flipped", F.lit(0))) % 2
    return df.withColumn("last", last).withColumn("then", F.struct(
        ((F.col("last.sets") + turns) % 2).alias("sets"), F.when(F.col("last").isNull(), turns).otherwise(0).alias("flips"))
    ).drop("flipped", "last")


def _state(then: Column, start: Column) -> Column:
    """The state (1 inside quotes) after `then`, from the state before."""
    return F.coalesce(then["sets"], (start + then["flips"]) % 2)


def join_lines(lines: DataFrame) -> DataFrame:
    """Lines (path, line_number, line, delimiter) -> records, under the same names.

    A record that spans several lines has the number of its first one, and holds their line
    breaks. A quoted field that is never closed runs to the end of its file. `lines` is read
    twice and should be a stored or checkpointed table.
    """
    quote, sep = F.col("line").contains('"'), F.col("delimiter")
    outside = F.when(quote, ends_open(F.col("line"), sep)).otherwise(False).cast("int")
    inside = F.when(quote, ends_open(F.concat(F.lit('"'), "line"), sep)).otherwise(True).cast("int")
    marked = (lines.withColumn("block", F.floor(F.col("line_number") / BLOCK_LINES))
              .withColumns({"outside": outside, "inside": inside})
              .withColumns({"sets": F.when(F.col("outside") == F.col("inside"), F.col("outside")),
                            "flips": (F.col("outside") > F.col("inside")).cast("int")}))
    in_block, by_file = ["path", "block"], Window.partitionBy("path").orderBy("block")
    scanned = _combined(marked, in_block, "line_number")
    ends = scanned.groupBy(*in_block).agg(F.max_by("then", "line_number").alias("then")).select(*in_block, "then.*")
    after = _combined(ends, ["path"], "block").select(*in_block, F.lag(_state(F.col("then"), F.lit(0)), 1, 0).over(by_file).alias("start"))

    in_order = Window.partitionBy(*in_block).orderBy("line_number")
    known = (scanned.join(after, in_block).withColumn("after", _state(F.col("then"), F.col("start")))
             .withColumn("before", F.coalesce(F.lag("after").over(in_order), "start"))
             .withColumn("first", F.max(F.when(F.col("before") == 0, F.col("line_number"))).over(in_order)))
    single = known.where("before = 0 and after = 0").select("path", "line_number", "line", "delimiter")
    # Only lines of longer records are grouped. Their first line may stand in an earlier block.
    parts = known.where("before = 1 or after = 1").select("path", "block", "line_number", "line", "delimiter", "first")
    earlier = parts.groupBy(*in_block).agg(F.max("first").alias("first")).select(
        *in_block, F.max("first").over(by_file.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    joined = (parts.join(earlier, in_block).groupBy("path", F.coalesce("first", "carried").alias("line_number"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_number", "line"))), lambda x: x["line"]), "\n")
                   .alias("line"), F.first("delimiter").alias("delimiter")))
    return single.unionByName(joined)
