"""Catalog tables for staging and company activity: created once, filled through the
catalog so that every row is visible by table name, and profiled column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CRM_TABLE, USAGE_TABLE, ACTIVITY_TABLE = "stg_crm_daily", "stg_product_usage_daily", "analytics_company_daily_activity"

# Each table with its columns and the date column that its folders are cut by.
TABLES = {
    CRM_TABLE: ("""company_id STRING, name STRING, country STRING, industry_tag STRING,
        last_contact_at TIMESTAMP_NTZ, load_date DATE""", "load_date"),
    USAGE_TABLE: ("company_id STRING, date DATE, active_users INT, events INT", "date"),
    ACTIVITY_TABLE: ("""activity_date DATE NOT NULL, company_id STRING NOT NULL, company_name STRING,
        country STRING, industry_tag STRING, last_contact_at TIMESTAMP_NTZ, active_users INT, events INT,
        active_users_7d BIGINT, is_churn_risk BOOLEAN,
        record_loaded_at TIMESTAMP DEFAULT current_timestamp()""", "activity_date"),
}


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create ``database`` at ``location`` and its three tables when absent; return their names.

    Existing tables keep their rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}'")
    for table, (columns, date_column) in TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) "
                  f"USING parquet PARTITIONED BY ({date_column})")
    return [f"{database}.{table}" for table in TABLES]


def append_to_table(rows: DataFrame, database: str, table: str) -> None:
    """Append rows to one of the tables by column name; columns left out take their default."""
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    rows.sparkSession.sql(f"INSERT INTO `{database}`.`{table}` ({columns}) SELECT {columns} FROM {{rows}}",
                          rows=rows.hint("rebalance", TABLES[table][1]))


def profile_tables(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Per table and column: the table's rows, the column's non-null values and how many of them differ."""

    def profile(table: str) -> DataFrame:
        rows = spark.table(f"`{database}`.`{table}`")
        columns = [F.struct(F.lit(c).alias("column_name"), F.count("*").alias("rows"), F.count(c).alias("filled"),
                            F.count_distinct(c).alias("distinct_values")) for c in rows.columns]
        return rows.agg(F.array(*columns).alias("columns")).select(F.lit(table).alias("table_name"),
                                                                   F.inline("columns"))

    return reduce(DataFrame.unionByName, map(profile, tables))
