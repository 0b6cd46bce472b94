"""Typed scans of the stored tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scanboard.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None,
               filters: dict[str, object] | None = None) -> DataFrame:
    """Read one stored table with its declared schema.

    ``filters`` are equality conditions (column to value).  They and the
    selected ``columns`` reach the Parquet scan as pushed filters and a
    pruned read schema.
    """
    from pyspark.sql import functions as F

    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    for col, value in (filters or {}).items():
        df = df.where(F.col(col).isNull() if value is None else F.col(col) == F.lit(value))
    return df.select(*columns) if columns else df


class TableSet:
    """Lazily opened tables of one folder, each read once per job.

    Opening a folder pins the session time zone to UTC: stored instants
    and ``as_of`` literals are UTC, and local views name their zone.
    """

    def __init__(self, spark: SparkSession, base: str):
        from scanboard.session import ensure_utc

        ensure_utc(spark)
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def path(self, name: str) -> str:
        return table_path(self.base, name)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("profiles")

    @cached_property
    def scans(self) -> DataFrame:
        return self.table("scans")

    @cached_property
    def card_taps(self) -> DataFrame:
        return self.table("card_taps")

    @cached_property
    def leads(self) -> DataFrame:
        return self.table("leads")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @cached_property
    def company_admins(self) -> DataFrame:
        return self.table("company_admins")

    @cached_property
    def business_offers(self) -> DataFrame:
        return self.table("business_offers")

    @cached_property
    def billing_events(self) -> DataFrame:
        return self.table("billing_events")

    @cached_property
    def portal_requests(self) -> DataFrame:
        return self.table("portal_requests")

    @cached_property
    def roster_rows(self) -> DataFrame:
        return self.table("roster_rows")

    @cached_property
    def phrasebook(self) -> DataFrame:
        return self.table("phrasebook")
