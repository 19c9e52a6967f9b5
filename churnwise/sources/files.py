"""Readers for files landed by other systems: dated CRM snapshot CSV files, usage
landings written by this library, and JSON-array usage files named by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date
from churnwise.functions.payload import is_json_object, single_json
from churnwise.schemas import CRM_FILE_SCHEMA, USAGE_COLUMNS, USAGE_RECORD_SCHEMA, USAGE_SCHEMA

DAY_IN_NAME = r"(\d{4}-\d{2}-\d{2})"


def day_from_file_name(prefix: str, suffix: str) -> F.Column:
    """The ``yyyy-mm-dd`` day in a file name ``<prefix><day><suffix>``, as a date."""
    pattern = f"^{prefix}{DAY_IN_NAME}{suffix.replace('.', '[.]')}$"
    return F.to_date(F.regexp_extract(F.col("_metadata.file_name"), pattern, 1))


def read_crm_csv(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """CRM staging rows from ``<folder>/crm_<load_date>.csv`` files.

    Each file has a header naming the five CRM columns; a file whose header
    differs fails the read.  ``load_date`` comes from the file name and only
    files dated ``start`` to ``end`` are kept.  Text is read as stored (blanks,
    case and non-ASCII letters kept); ``last_contact_at`` is wall-clock time.
    Fields are quoted where needed, with quotes inside doubled; an empty field is NULL
    and ``""`` an empty text.  Quoted texts may hold line breaks, so each file is one task.
    """
    rows = (spark.read.schema(CRM_FILE_SCHEMA)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("escape", '"')
            .option("multiLine", True)
            .option("nullValue", "\u0000")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("pathGlobFilter", "crm_*.csv")
            .csv(folder))
    out = rows.select("*", day_from_file_name("crm_", ".csv").alias("load_date"))
    if start is not None:
        out = out.where(F.col("load_date") >= F.lit(as_date(start)))
    if end is not None:
        out = out.where(F.col("load_date") <= F.lit(as_date(end)))
    return out


def read_usage_landing(spark: SparkSession, root: str) -> DataFrame:
    """Usage landed by :func:`churnwise.sinks.files.land_usage_json`: JSON lines under
    ``<root>/ds=<day>/``, in the usage staging column order."""
    landed = spark.read.schema(USAGE_SCHEMA).option("dateFormat", "yyyy-MM-dd").json(root)
    return landed.select(*USAGE_COLUMNS)


def read_usage_json_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Usage staging rows from ``<folder>/usage_<ds>.json`` files, each one JSON array
    of records with company_id, date, active_users and events.

    ``ds`` comes from the file name.  A file that is not a JSON array of objects (an
    object, other JSON or elements, text after the array, or broken text) fails the
    load; an empty array gives no rows.  Each file is one task, as with any multi-line JSON file.
    """
    files = (spark.read.option("pathGlobFilter", "usage_*.json")
             .text(folder, wholetext=True).select("value", day_from_file_name("usage_", ".json").alias("ds"),
                                  F.col("_metadata.file_name").alias("_file")))
    parsed = F.from_json(F.col("value"), "array<string>")
    elements = F.try_variant_get(single_json(F.col("value")), "$", "array<variant>")
    checked = files.select(
        "ds",
        F.when(elements.isNull() | F.exists(elements, lambda e: ~is_json_object(e)),
               F.raise_error(F.concat(F.lit("usage file is not a JSON array of records: "), F.col("_file"))))
        .otherwise(parsed).alias("_elements"))
    records = checked.select("ds", F.explode("_elements").alias("_el"))
    typed = records.select("ds", F.from_json(F.col("_el"), USAGE_RECORD_SCHEMA,
                                             {"dateFormat": "yyyy-MM-dd"}).alias("r"))
    return typed.select("r.company_id", "r.date", "r.active_users", "r.events", "ds")
