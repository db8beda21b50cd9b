"""Removal of lines that recur across documents, by a tree of line templates.

The tree has a fixed depth: lines are told apart by their number of tokens, then by their
leading tokens, with digits set aside. Within a leaf, a field whose value few documents have
at its place is variable. Lines that share all other fields share a template.
Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import checkpoint, read, stored_row, text_key

LEADING_TOKENS = 4
MIN_DOCUMENTS = 3
# Shorter lines of fewer tokens recur by chance and are left alone. Scripts without spaces
# have few tokens but say more in a character, so their characters count up to twice.
MIN_TOKENS = 3
MIN_LENGTH = 8
MIN_CONSTANT = 0.8
# A line is compared in this many fields at most: its tokens, or runs of them if it is long.
FIELDS = 10


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with its `row_id`, text key, position, leaf, and the hashes of its fields, which are none for a line too short to compare. All numbers count as equal; the texts of lines are not carried along."""
    split = docs.select("row_id", *text_key(F.col("text")), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    plain = split.select("row_id", "text_h1", "text_h2", "at",
                         F.regexp_replace(F.trim("line"), "[0-9]+", "0").alias("line"))
    tokens = plain.select("row_id", "text_h1", "text_h2", "at", F.split("line", " ").alias("tokens"),
                          ((F.length("line") + F.octet_length("line")) / 2 >= MIN_LENGTH).alias("long"))
    return tokens.select(
        "row_id", "text_h1", "text_h2", "at",
        F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING_TOKENS)).alias("leaf"),
        F.expr(f"""if(long or size(tokens) >= {MIN_TOKENS}, transform(sequence(0, least(size(tokens), {FIELDS}) - 1), i -> hash(slice(tokens,
            i * size(tokens) div least(size(tokens), {FIELDS}) + 1,
            (i + 1) * size(tokens) div least(size(tokens), {FIELDS})
            - i * size(tokens) div least(size(tokens), {FIELDS})))), array())""").cast("array<int>").alias("fields"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Where recurring lines stand in the texts of `docs` (`row_id`, `text`): `text_h1`,
    `text_h2`, `at` (position of the line in the text), `template`, `first` (the smallest
    `row_id` with that text) and `kept` (whether that row keeps the line).

    A template recurs if lines of at least MIN_DOCUMENTS rows have it and at least
    MIN_CONSTANT of its fields are constant. One row, the first with the smallest text
    key, keeps its lines, so nothing vanishes from the corpus as a whole.
    """
    place = ["text_h1", "text_h2", "at", "leaf", "fields"]
    found = checkpoint(_lines(docs.where(F.col("text").isNotNull())).groupBy(*place).agg(
        F.count(F.lit(1)).alias("copies"), F.min("row_id").alias("first")))
    # Only after the checkpoint, else every line would be split again for this filter.
    found = found.where(F.size("fields") > 0)
    # One row for each different line, however many documents have it.
    line = found.groupBy("leaf", "fields").agg(F.sum("copies").alias("n"))
    shared = line.groupBy("leaf").agg(F.sum("n").alias("lines")).where(F.col("lines") >= MIN_DOCUMENTS)
    field = (line.join(shared.select("leaf"), "leaf")
             .select("leaf", F.xxhash64("leaf", "fields").alias("id"), "n", F.posexplode("fields").alias("place", "value"))
             .select("leaf", "id", "n", F.xxhash64("leaf", "place", "value").alias("field")))
    constant = field.groupBy("field").agg(F.sum("n").alias("seen")).where(F.col("seen") >= MIN_DOCUMENTS)
    template = checkpoint(field.join(constant, "field", "left").groupBy("leaf", "id").agg(
        F.expr("bit_xor(if(seen is null, 0L, field))").alias("constant"),
        (F.count("seen") / F.count(F.lit(1))).alias("share"))
        .where(F.col("share") >= MIN_CONSTANT)
        .select("id", F.xxhash64("leaf", "constant").alias("template")))
    own = found.select("text_h1", "text_h2", "at", "copies", "first", F.xxhash64("leaf", "fields").alias("id")).join(template, "id")
    texts = own.select("template", "text_h1", "text_h2", "copies").distinct()
    recurring = checkpoint(texts.groupBy("template").agg(
        F.sum("copies").alias("documents"), F.min(F.struct("text_h1", "text_h2")).alias("keeper"))
        .where(F.col("documents") >= MIN_DOCUMENTS))
    kept = (F.col("text_h1") == F.col("keeper.text_h1")) & (F.col("text_h2") == F.col("keeper.text_h2"))
    return (own.join(recurring, "template").withColumn("kept", kept)
            .where(~F.col("kept") | (F.col("copies") > 1))
            .select("text_h1", "text_h2", "at", "template", "first", "kept"))


def drop_recurring_lines(docs: DataFrame, row_id: Column | None = None) -> DataFrame:
    """The rows of `docs` with recurring lines cut from `text`, and `lines_dropped` (int).

    Rows with equal texts count one by one, and at most one of them keeps a recurring line.
    A null text stays null; a text may become empty. An input column named `lines_dropped`
    is replaced.

    `row_id` is a long that tells rows apart and is the same whenever `docs` is read, such as
    `stored_row()`. Without it, the rows are numbered and written to the checkpoint folder.
    """
    docs = docs.drop("lines_dropped")
    rest = docs.columns
    rows = docs.select(F.struct(*rest).alias("row"), "text",
                       (F.monotonically_increasing_id() if row_id is None else row_id).alias("row_id"))
    if row_id is None:
        rows = checkpoint(rows.drop("text")).select("row", "row.text", "row_id")
    drops = checkpoint(recurring_lines(rows.select("row_id", "text")).groupBy("text_h1", "text_h2").agg(
        F.min("first").alias("first"), F.collect_set("at").alias("recurring"),
        F.collect_set(F.when(~F.col("kept"), F.col("at"))).alias("elsewhere")))
    joined = (rows.select("row", "row_id", *text_key(F.col("text"))).join(drops, ["text_h1", "text_h2"], "left")
              .select("row", F.when(F.col("row_id") == F.col("first"), F.col("elsewhere"))
                      .otherwise(F.col("recurring")).alias("dropped")))
    # The lambda over a single array splits each text once.
    text = F.when(F.coalesce(F.size("dropped"), F.lit(0)) <= 0, F.col("row.text")).otherwise(F.transform(
        F.array(F.split("row.text", "\n")), lambda lines: F.array_join(F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped"), lambda i: F.get(lines, i)), "\n"))[0])
    return joined.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in rest],
                         F.greatest(F.size("dropped"), F.lit(0)).alias("lines_dropped"))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(read(spark, sf_dir, "documents").select("doc_id", "text"), stored_row())
