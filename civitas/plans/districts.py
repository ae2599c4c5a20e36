"""Public records side by side for each district: companies, their contracts, property prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.ordering import frozen
from civitas.operators.stats import exact_quantiles
from civitas.plans import params
from civitas.plans.registry import snapshot
from civitas.plans.trades import property_trades_load, standardise_addresses
from civitas.sources.tables import read_table


def _in_year(day: Column, year: int) -> Column:
    return (day >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (day < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < float("inf"))


def _companies(spark: SparkSession, root: str, month: str) -> DataFrame:
    """Active companies of a snapshot with the district of their address, null if it isn't found."""
    active = snapshot(spark, root, month).where(F.lower(F.trim("status")) == "active")
    return standardise_addresses(spark, root, active.select("tax_id", "address", "capital_ntd")).select("tax_id", "capital_ntd", "district_code")


def _awards(spark: SparkSession, root: str, year: int) -> DataFrame:
    """``tax_id, awards, awards_ntd``: the year's contracts of each vendor, whose tax_id may be null."""
    amount = F.col("amount_ntd")
    valid = read_table(spark, root, "procurement_awards").where(_in_year(F.col("award_date"), year) & _finite(amount) & (amount >= 0))
    return valid.groupBy(F.col("vendor_tax_id").alias("tax_id")).agg(F.count("*").alias("awards"), F.sum(amount).alias("awards_ntd"))


def _trades(spark: SparkSession, root: str, year: int) -> DataFrame:
    return property_trades_load(spark, root).where(_in_year(F.col("trade_date"), year)).select("trade_id", "district_code", "unit_price").dropDuplicates(["trade_id"])


def district_profile(spark: SparkSession, root: str, snapshot_month: str = params.SNAPSHOT_MONTH, year: int = params.AWARD_YEAR) -> DataFrame:
    """Population, active companies with capital and contracts, and property trades of every district.

    Contracts belong to the districts of the companies that won them. Counts and sums are 0
    where nothing was found; the median price of a district without priced trades is null.
    """
    companies, trades = frozen(_companies(spark, root, snapshot_month)), frozen(_trades(spark, root, year))
    capital = companies.groupBy("district_code").agg(F.count("*").alias("companies"), F.sum("capital_ntd").alias("capital_ntd"))
    awards = (companies.select("tax_id", "district_code").distinct().join(_awards(spark, root, year), "tax_id")
              .groupBy("district_code").agg(F.sum("awards_ntd").alias("awards_ntd")))
    counts = trades.groupBy("district_code").agg(F.count("*").alias("trades"))
    prices = exact_quantiles(trades.where(_finite(F.col("unit_price"))), ["district_code"], "unit_price", {"median_unit_price": 0.5})
    profile = read_table(spark, root, "districts").select("district_code", "population")
    for found in (capital, awards, counts, prices):
        profile = profile.join(found, "district_code", "left")
    return profile.select("district_code", "population", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("companies", "capital_ntd", "awards_ntd", "trades")],
                          "median_unit_price")


def records_without_district(spark: SparkSession, root: str, snapshot_month: str = params.SNAPSHOT_MONTH, year: int = params.AWARD_YEAR) -> DataFrame:
    """``kind, records``: companies, awards and trades that the profile can't place."""
    companies = _companies(spark, root, snapshot_month)
    placed = companies.where("district_code IS NOT NULL AND tax_id IS NOT NULL").select("tax_id")
    lost = {"company": companies.where("district_code IS NULL").agg(F.count("*").alias("records")),
            "award": _awards(spark, root, year).join(placed, "tax_id", "left_anti").agg(F.coalesce(F.sum("awards"), F.lit(0)).alias("records")),
            "trade": _trades(spark, root, year).where("district_code IS NULL").agg(F.count("*").alias("records"))}
    first, *others = [found.select(F.lit(kind).alias("kind"), "records") for kind, found in lost.items()]
    return first.union(others[0]).union(others[1])
