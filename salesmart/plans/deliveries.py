"""Jobs over the files that branches deliver: one row per file, with its path
(`source/drop date/file name`), its delimiter and its text."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import store
from salesmart.functions.delimited import record_fields, text_records, unquote
from salesmart.functions.text import clean_currency, integer_text, parse_verbose_date
from salesmart.operators.records import ends_open, join_lines
from salesmart.plans.ingest import append_defects, append_load
from salesmart.sources.landing import AS_WRITTEN, read_text_lines
from salesmart.sources.tables import read_table

RESELLER_FIELDS = ["ResellerKey", "BusinessType", "Reseller", "City", "StateProvince", "CountryRegion"]
SALES_FIELDS = {
    "SalesOrderNumber": None, "OrderDate": parse_verbose_date, "ProductKey": None, "ResellerKey": None, "EmployeeKey": None,
    "SalesTerritoryKey": None, "Quantity": integer_text, "UnitPrice": clean_currency, "Sales": clean_currency, "Cost": clean_currency,
}


def delivered_records(files: DataFrame) -> DataFrame:
    """Every record after a file's header: path, table_name, line_number (the record's
    number, the header being 1), line, header, fields (as written) and `rejected` (more
    fields than the header). A file without such records gives one row with a null line."""
    sep = F.col("delimiter")
    name = F.substring_index("path", "/", -1)
    texts = files.select("path", "delimiter", F.regexp_replace(name, r"\.[^.]*$", "").alias("table_name"),
                         text_records(F.col("content"), sep).alias("records"))
    rows = texts.select(
        "path", "delimiter", "table_name", record_fields(F.try_element_at("records", F.lit(1)), sep).alias("header"),
        F.posexplode_outer(F.slice("records", F.lit(2), F.greatest(F.size("records"), F.lit(1)))).alias("pos", "line"))
    return (rows.withColumn("fields", record_fields(F.col("line"), sep))
            .select("path", "table_name", (F.col("pos") + 2).alias("line_number"), "line", "header", "fields",
                    F.coalesce(F.size("fields") > F.size("header"), F.lit(False)).alias("rejected")))


def _field(name: str) -> Column:
    """The value of a column by its name in `header`; missing and empty ones are null."""
    # A header without the column gives position 0, which get() turns into null.
    at = F.array_position(F.transform("header", unquote), F.lit(name)).cast("int")
    return F.nullif(unquote(F.get("fields", at - 1)), F.lit("")).alias(name)


def _log_rejected(spark: SparkSession, data_dir: str, records: DataFrame, job: str) -> None:
    """Adds the rejected records to the defects table."""
    rejected = store.write_parquet(
        records.where("rejected").select("path", "table_name", "line_number", "line", "rejected"),
        store.run_path(spark, data_dir, job))
    append_defects(spark, rejected, store.table_path(spark, data_dir, "curated", "defects"))


def defects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and rejected records of every delivered `.csv` file, beside the rejects of
    the same file in the source's drop before; logs each reject to the defects table."""
    files = read_table(spark, data_dir, "delivered_files").where(F.col("path").endswith(".csv"))
    records = delivered_records(files)
    _log_rejected(spark, data_dir, records, "defects_by_file")
    counts = records.groupBy("path").agg(F.count("line").alias("records"), F.count_if("rejected").alias("rejected"))
    parts = F.split("path", "/")
    earlier = Window.partitionBy("source", "file_name").orderBy("drop_date")
    return (counts.select(parts[0].alias("source"), parts[2].alias("file_name"),
                          parts[1].cast("date").alias("drop_date"), "records", "rejected")
            .withColumn("previous_rejected", F.lag("rejected").over(earlier)))


def state_periods(states: DataFrame, key: str, fields: list[str], day: str) -> DataFrame:
    """Unbroken runs of equal states (nulls are equal): key and fields, `valid_from` and
    `valid_to`, the day of the next different state. `states` has one row per key and day."""
    in_time = Window.partitionBy(key).orderBy(day)
    state = F.struct(*fields)
    first = F.row_number().over(in_time) == 1
    changed = states.withColumn("__new", first | ~state.eqNullSafe(F.lag(state).over(in_time))).where("__new")
    return changed.select(key, *fields, F.col(day).alias("valid_from"), F.lead(day).over(in_time).alias("valid_to"))


def reseller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Details of every reseller over time, from the Reseller files of all branches.

    Of several records of a reseller in one day's drops the last counts, in path order.
    Writes the ResellerHistory table and logs rejected records.
    """
    files = read_table(spark, data_dir, "delivered_files").where(F.col("path").endswith("/Reseller.csv"))
    records = delivered_records(files)
    _log_rejected(spark, data_dir, records, "reseller_history")

    rows = records.where(F.col("line").isNotNull() & ~F.col("rejected")).select(
        *[_field(name) for name in RESELLER_FIELDS], "path", "line_number",
        F.split("path", "/")[1].cast("date").alias("day"))
    details = RESELLER_FIELDS[1:]
    daily = (rows.where(F.col("ResellerKey").isNotNull()).groupBy("ResellerKey", "day")
             .agg(F.max_by(F.struct(*details), F.struct("path", "line_number")).alias("last"))
             .select("ResellerKey", "day", "last.*"))
    return store.write_parquet(state_periods(daily, "ResellerKey", details, "day"),
                               store.table_path(spark, data_dir, "curated", "ResellerHistory"))


def stored_records(spark: SparkSession, folder: str, file_name: str, delimiters: DataFrame) -> DataFrame:
    """Every non-empty record of the files called `file_name` anywhere below `folder`: path (from
    `folder` on), line_number, line and delimiter.

    `delimiters` has the `path` and `delimiter` of each file; a file that it lacks has a null
    one. Files are read in splits of any size, also where quoted fields hold line breaks.
    """
    lines = read_text_lines(spark, folder, file_name, {**AS_WRITTEN, "recursiveFileLookup": "true"})
    # File paths come URL-encoded, where a plus sign stands for itself.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    below = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    lines = lines.withColumn("path", F.substring(path, F.locate(below, path) + len(below), F.length(path)))
    lines = lines.join(delimiters.select("path", "delimiter"), "path", "left")
    records = join_lines(lines.where(F.col("delimiter").isNotNull())).withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    return (records.unionByName(lines.where(F.col("delimiter").isNull()).select(*records.columns))
            .where(F.col("line") != ""))


def load_sales_files(spark: SparkSession, folder: str, delimiters: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Loads every Sales.csv below `folder` into the typed table `root`/Sales.

    Records with more fields than their header, or with a quoted field that is never closed, go
    to `root`/defects. A file fails if its
    delimiter is unknown or its header lacks a column; the others are loaded. Returns the
    table, and the path and error of each file that failed.
    """
    records = stored_records(spark, folder, "Sales.csv", delimiters)
    records = store.write_parquet(records, f"{root}/records")
    header = F.transform(record_fields(F.col("first.line"), F.col("delimiter")), unquote)
    files = (records.groupBy("path", "delimiter").agg(F.min(F.struct("line_number", "line")).alias("first"))
             .select("path", F.col("first.line_number").alias("header_line"), header.alias("header")))
    missing = F.array_except(F.array(*map(F.lit, SALES_FIELDS)), "header")
    files = files.withColumn("error", F.when(F.col("header").isNull(), "no delimiter is known for the file").when(
        F.size(missing) > 0, F.concat(F.lit("the header lacks "), F.array_join(missing, ", "))))
    rows = (records.join(files.where(F.col("error").isNull()), "path").where(F.col("line_number") > F.col("header_line"))
            .withColumn("fields", record_fields(F.col("line"), F.col("delimiter"))))
    open_field = F.col("line").contains('"') & ends_open(F.col("line"), F.col("delimiter"))
    rows = rows.withColumns({"rejected": (F.size("fields") > F.size("header")) | open_field, "table_name": F.lit("Sales")})
    append_defects(spark, rows.select("path", "table_name", "line_number", "line", "rejected"), f"{root}/defects")
    typed = [kind(_field(name)).alias(name) if kind else _field(name) for name, kind in SALES_FIELDS.items()]
    table = append_load(rows.where(~F.col("rejected")).select("path", *typed), f"{root}/Sales")
    return table, files.where(F.col("error").isNotNull()).select("path", "error")
