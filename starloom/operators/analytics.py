"""Sales reports over the star schema.

Every report first aggregates the current facts by the foreign keys it needs
(a map-side partial aggregate, so one buyer with a tenth of all orders costs
one row per task), and only then joins the much smaller result to the
dimensions and re-aggregates by the dimension attributes. No report shuffles
or joins the fact row by row.

Revenue is ``units_sold * unit_price`` summed exactly as ``decimal(38,2)``.
No exchange rates exist, so every money figure is kept per currency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.facts import fact_current
from starloom.operators.versions import latest_row_versions, newest_by_source_time

REVENUE_TYPE = "decimal(38,2)"


def revenue(units: str = "units_sold", price: str = "unit_price") -> Column:
    return (F.col(units).cast("decimal(10,0)") * F.col(price)).cast(REVENUE_TYPE)


def _preaggregate(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("units_sold").cast("long")).alias("units"),
        F.sum(revenue()).cast(REVENUE_TYPE).alias("revenue"),
    )


def _reaggregate(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
    )


def _currency_codes(dim_currency: DataFrame) -> DataFrame:
    return dim_currency.select("currency_id", "currency_code")


def sales_by_country(fact_current: DataFrame, dim_location: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Orders, units and revenue per delivery country (as stored) and currency."""
    pre = _preaggregate(fact_current, "agreed_delivery_location_id", "currency_id")
    loc = dim_location.select(F.col("location_id").alias("agreed_delivery_location_id"), "country")
    joined = pre.join(loc, "agreed_delivery_location_id").join(_currency_codes(dim_currency), "currency_id")
    return _reaggregate(joined, "country", "currency_code")


def top_designs_by_country(fact_current: DataFrame, dim_location: DataFrame, dim_design: DataFrame,
                           countries: int = 5, designs: int = 3) -> DataFrame:
    """The top designs by units in each of the countries with the most units.

    Countries with a non-null name rank by total units (ties by name); design
    names rank within each country by units (ties by name). Ids sharing a
    design name form one design.
    """
    pre = fact_current.groupBy("agreed_delivery_location_id", "design_id").agg(
        F.sum(F.col("units_sold").cast("long")).alias("units"))
    loc = dim_location.select(F.col("location_id").alias("agreed_delivery_location_id"), "country")
    des = dim_design.select("design_id", "design_name")
    by_design = (
        pre.join(loc, "agreed_delivery_location_id").join(des, "design_id")
        .where(F.col("country").isNotNull())
        .groupBy("country", "design_name").agg(F.sum("units").cast("long").alias("design_units"))
    )
    by_country = by_design.groupBy("country").agg(F.sum("design_units").cast("long").alias("country_units"))
    order = [F.col("country_units").desc(), F.col("country").asc()]
    top_countries = by_country.orderBy(*order).limit(countries).withColumn(
        "country_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    ranked = by_design.join(top_countries, "country").withColumn(
        "design_rank",
        F.row_number().over(Window.partitionBy("country").orderBy(
            F.col("design_units").desc(), F.col("design_name").asc())).cast("int"),
    )
    return ranked.where(F.col("design_rank") <= designs).select(
        "country_rank", "country", "country_units", "design_rank", "design_name", "design_units"
    )


def top_staff_by_revenue(fact_current: DataFrame, dim_staff: DataFrame, dim_currency: DataFrame,
                         currency_code: str = "GBP", top: int = 10) -> DataFrame:
    """The staff with the most revenue from current orders in one currency."""
    ids = dim_currency.where(F.col("currency_code") == F.lit(currency_code)).select("currency_id")
    pre = (
        fact_current.join(ids, "currency_id", "left_semi")
        .groupBy("sales_staff_id").agg(F.sum(revenue()).cast(REVENUE_TYPE).alias("revenue"))
    )
    staff = dim_staff.select(F.col("staff_id").alias("sales_staff_id"), "first_name", "last_name")
    order = [F.col("revenue").desc(), F.col("sales_staff_id").asc()]
    ranked = pre.orderBy(*order).limit(top).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (
        ranked.join(staff, "sales_staff_id", "left")
        .select("rank", F.col("sales_staff_id").alias("staff_id"), "first_name", "last_name", "revenue")
    )


def sales_by_month(fact_current: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Orders, units and revenue per month of order creation and currency."""
    pre = _preaggregate(fact_current, "created_date", "currency_id")
    cal = dim_date.select(F.col("date_id").alias("created_date"), "year", "month", "month_name")
    joined = pre.join(cal, "created_date").join(_currency_codes(dim_currency), "currency_id")
    return _reaggregate(joined, "year", "month", "month_name", "currency_code")


def sales_by_department(fact_current: DataFrame, dim_staff: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Orders, units and revenue per selling department (current name and
    location of the seller's department) and currency."""
    pre = _preaggregate(fact_current, "sales_staff_id", "currency_id")
    staff = dim_staff.select(F.col("staff_id").alias("sales_staff_id"), "department_name", "location")
    joined = pre.join(staff, "sales_staff_id").join(_currency_codes(dim_currency), "currency_id")
    return _reaggregate(joined, "department_name", "location", "currency_code")


def sales_by_counterparty(fact_current: DataFrame, dim_counterparty: DataFrame,
                          dim_currency: DataFrame) -> DataFrame:
    """Orders, units and revenue per buyer and currency, with the buyer's share
    of all units sold in that currency."""
    pre = _reaggregate(
        _preaggregate(fact_current, "counterparty_id", "currency_id").join(
            _currency_codes(dim_currency), "currency_id"),
        "counterparty_id", "currency_code")
    totals = pre.groupBy("currency_code").agg(F.sum("units").alias("_currency_units"))
    names = dim_counterparty.select("counterparty_id", "counterparty_legal_name")
    return (
        pre.join(totals, "currency_code").join(names, "counterparty_id", "left")
        .select(
            "counterparty_id", "currency_code", "counterparty_legal_name",
            F.col("orders").cast("long").alias("orders"), F.col("units").cast("long").alias("units"),
            F.col("revenue").cast(REVENUE_TYPE).alias("revenue"),
            F.try_divide(F.col("units").cast("double"), F.col("_currency_units").cast("double")).alias("share_of_units"),
        )
    )


def current_source_orders(sales_order: DataFrame) -> DataFrame:
    """The current version of every order in the log by source time: greatest
    ``last_updated``, then latest capture."""
    return newest_by_source_time(sales_order, "sales_order_id")


def approx_distinct_buyers_by_country(sales_order: DataFrame, address: DataFrame,
                                      lg_config_k: int = 14) -> DataFrame:
    """Orders and an estimate of distinct buyers per delivery country.

    Buyers are counted with mergeable HyperLogLog sketches: one sketch per
    delivery location (built with a map-side partial aggregate), joined to the
    addresses and unioned per country. ``lg_config_k`` 14 gives a relative
    standard error under 1%.
    """
    current = current_source_orders(sales_order)
    per_location = current.groupBy("agreed_delivery_location_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_agg("counterparty_id", lg_config_k).alias("sketch"),
    )
    loc = latest_row_versions(address, "address_id").select(
        F.col("address_id").alias("agreed_delivery_location_id"), "country")
    return (
        per_location.join(loc, "agreed_delivery_location_id")
        .groupBy("country")
        .agg(F.sum("orders").cast("long").alias("orders"),
             F.hll_union_agg("sketch", True).alias("sketch"))
        .select("country", "orders", F.hll_sketch_estimate("sketch").cast("double").alias("buyers"))
    )


def order_revisions(sales_order: DataFrame) -> DataFrame:
    """Per order: number of distinct versions, and the last-updated time and
    units of its first and current version (ordered by ``last_updated``, then
    first capture)."""
    from starloom.operators.facts import versions

    v = versions(sales_order).select(
        "sales_order_id",
        F.struct("last_updated", "first_checked_at", "first_row_seq").alias("o"),
        "last_updated", "units_sold",
    )
    first = F.min(F.struct("o", "last_updated", "units_sold"))
    last = F.max(F.struct("o", "last_updated", "units_sold"))
    return v.groupBy("sales_order_id").agg(
        F.count(F.lit(1)).alias("versions"), first.alias("f"), last.alias("l")
    ).select(
        "sales_order_id", "versions",
        F.col("f.last_updated").alias("first_updated"), F.col("l.last_updated").alias("last_updated"),
        F.col("f.units_sold").alias("first_units"), F.col("l.units_sold").alias("current_units"),
    )


def sales_summary(fact: DataFrame, dim_location: DataFrame, dim_design: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Orders, units and revenue of current orders per country, design name, seller and currency.

    The fact is summed by its ids first; names come to one row per group.
    """
    keys = ["agreed_delivery_location_id", "design_id", "sales_staff_id", "currency_id"]
    sums = _preaggregate(fact_current(fact), *keys)
    named = (sums.join(dim_location.select(F.col("location_id").alias(keys[0]), "country"), keys[0])
             .join(dim_design.select("design_id", "design_name"), "design_id").join(_currency_codes(dim_currency), "currency_id"))
    return _reaggregate(named, "country", "design_name", "sales_staff_id", "currency_code").select(
        "country", "design_name", "sales_staff_id", "currency_code", F.col("orders").cast("long").alias("orders"),
        F.col("units").cast("long").alias("units"), F.col("revenue").cast(REVENUE_TYPE).alias("revenue"))
