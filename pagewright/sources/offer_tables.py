"""The lasting offer store: catalog tables for the price history and the staged batch, with column rules.

Both tables live under one folder that outlasts the run::

    <root>/<version>/offers       the price history
    <root>/<version>/offers_tmp   the staged batch
    <root>/<version>/rejects      rows that a load set aside, with the reason
    <root>/_current               names the version in use

Recreating the tables fills a new version and then moves the pointer in one step, so a stop leaves
the earlier tables whole, and readers of them are not disturbed. Earlier versions stay until
someone removes them. A session whose catalog forgets its tables finds them again with ``open_tables``.

The catalog enforces text limits and the default price. It does not enforce required columns of file
tables, so ``load`` checks those, and it checks the limits first to name each rejected row's reason.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators.history import max_id, with_surrogate_ids
from pagewright.schemas import HISTORY_COLUMNS, OFFER_FIELDS, TEXT_LIMITS
from pagewright.sources import fs

DATABASE = "pagewright"
HISTORY, STAGING = "offers", "offers_tmp"
REQUIRED = ("id", "link")
REQUIRED_PROPERTY = "pagewright.required"


def default_root(spark: SparkSession) -> str:
    """The store's folder in the warehouse, which all runs share."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/pagewright_offers"


def _column_rules() -> str:
    types = [("id", "bigint")] + [(n, f"varchar({TEXT_LIMITS[n]})" if n in TEXT_LIMITS else t) for n, t in OFFER_FIELDS]
    return ", ".join(f"{n} {t}{' default 0' if n == 'price' else ''}" for n, t in types)


@dataclass(frozen=True)
class OfferTables:
    """One version of the two tables, registered in the session's catalog."""

    spark: SparkSession
    path: str

    def register(self) -> OfferTables:
        """Enter both tables in the catalog, in place of those of another version; no file is removed."""
        self.spark.sql(f"create database if not exists {DATABASE}")
        for table in (HISTORY, STAGING):
            self.spark.sql(f"drop table if exists {DATABASE}.{table}")  # external: its files stay
            self.spark.sql(
                f"create table {DATABASE}.{table} ({_column_rules()}) using parquet location '{self.path}/{table}'"
                f" tblproperties ('{REQUIRED_PROPERTY}' = '{','.join(REQUIRED)}')")
        return self

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{DATABASE}.{name}")

    def load(self, name: str, rows: DataFrame) -> None:
        """Insert ``rows`` by column name; a column they lack takes its default.

        Rows without a required value or with a text over its limit go to the rejects instead, with
        the first reason that applies: ``missing:<column>`` or ``too_long:<column>``.
        """
        columns = [c for c in HISTORY_COLUMNS if c in rows.columns]
        judged = rows.select(*columns, broken_rule(columns).alias("reason"))
        judged.where(F.col("reason").isNotNull()).withColumn("table_name", F.lit(name)).write.mode("append").parquet(f"{self.path}/rejects")
        good = judged.where(F.col("reason").isNull()).select(columns)
        names = ", ".join(columns)
        self.spark.sql(f"insert into {DATABASE}.{name} ({names}) select {names} from {{rows}}", rows=good)

    def rejects(self) -> DataFrame:
        """Every row that a load set aside, with ``table_name`` and ``reason``."""
        return self.spark.read.option("mergeSchema", True).parquet(f"{self.path}/rejects")

    def column_report(self, name: str) -> DataFrame:
        """One row per column of a table: its rules as the catalog has them, and how many rows have a value."""
        table = self.table(name)
        rules = {r.col_name: r.data_type for r in self.spark.sql(f"describe table {DATABASE}.{name}").collect()[: len(table.columns)]}
        properties = self.spark.sql(f"show tblproperties {DATABASE}.{name} ('{REQUIRED_PROPERTY}')").first()
        required = properties.value.split(",")
        rows = []
        for place, field in enumerate(table.schema, start=1):
            kind = rules[field.name]
            text = kind.startswith("varchar(")
            rows.append(F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(place).alias("position"),
                F.lit("string" if text else kind).alias("column_type"),
                F.lit(int(kind[8:-1]) if text else None).cast("int").alias("max_length"),
                F.lit(field.name in required).alias("required"),
                F.lit(field.metadata.get("CURRENT_DEFAULT")).cast("decimal(10,2)").alias("default_value"),
                F.col(field.name).alias("filled"),
            ))
        return table.agg(*[F.count(c).alias(c) for c in table.columns]).select(F.inline(F.array(*rows)))


def broken_rule(columns: list[str]) -> Column:
    """The first column rule that a row breaks, or null."""
    missing = [F.when(F.col(c).isNull() if c in columns else F.lit(True), F.lit(f"missing:{c}")) for c in REQUIRED]
    too_long = [F.when(F.length(c) > n, F.lit(f"too_long:{c}")) for c, n in TEXT_LIMITS.items() if c in columns]
    return F.coalesce(*missing, *too_long)


def open_tables(spark: SparkSession, root: str | None = None) -> OfferTables:
    """The tables that the last complete set-up left under ``root``; raises FileNotFoundError when there are none."""
    root = root or default_root(spark)
    path = fs.read_text(spark, f"{root}/_current")
    if path is None:
        raise FileNotFoundError(f"no offer tables under {root}")
    return OfferTables(spark, path).register()


def recreate_tables(spark: SparkSession, history: DataFrame, staged: DataFrame, root: str | None = None) -> OfferTables:
    """Set both tables up anew and load them: ``history`` with its ids, ``staged`` with new ids above those.

    ``staged`` must be read from files, since its ids are given in two passes.
    """
    root = root or default_root(spark)
    tables = OfferTables(spark, f"{root}/{uuid.uuid4().hex}").register()
    tables.load(HISTORY, history)
    tables.load(STAGING, with_surrogate_ids(staged, max_id(history)))
    fs.write_text(spark, f"{root}/_current", tables.path)
    return tables
