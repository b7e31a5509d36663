"""What a change in revenue came from: prices, quantities, or the mix of products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import rounded_quotient

_WHOLE = "decimal(38,0)"


def revenue_drivers(sold: DataFrame, segment: str, y0: int, y1: int) -> DataFrame:
    """The segment's revenue in both years and the three effects that add up to its change.

    sold has one row per product and year: segment, product_id, year, units and
    revenue (two decimals). Returns y<y0>, y<y1> and

    - price_effect: for products with positive units in both years, the units of y1
      times the change of the product's mean price;
    - quantity_effect: the change of the segment's units times its mean price in y0,
      and 0 unless it had positive units then;
    - mix_effect: the rest, which new and dropped products are part of.

    The first two are rounded to cents, halves away from zero. Sums of fractions of a
    cent carry 19 decimals; what they miss is taken off by rounding to 12 first.
    """

    def cents(amount: Column) -> Column:
        return (amount * 100).cast(_WHOLE)

    def in_year(column: str, year: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col(column))), F.lit(0)).cast(_WHOLE)

    by_product = (
        sold.where(F.col("year").isin(y0, y1))
        .withColumn("cents", cents(F.col("revenue")))
        .groupBy(segment, "product_id")
        .agg(*(in_year(column, year).alias(f"{column}_{k}") for k, year in enumerate((y0, y1)) for column in ("units", "cents")))
    )
    # Units of y1 at the mean price of y0, as whole cents and the fraction that is left.
    both = (F.col("units_0") > 0) & (F.col("units_1") > 0)
    at_old_price = (F.col("units_1") * F.col("cents_0")).cast(_WHOLE)
    rest = at_old_price % F.col("units_0")
    whole = ((at_old_price - rest) / F.col("units_0")).cast(_WHOLE)
    fraction = rest.cast("decimal(18,0)") / F.col("units_0").cast("decimal(18,0)")
    sums = by_product.groupBy(segment).agg(
        *(F.sum(name).cast(_WHOLE).alias(name) for name in ("units_0", "units_1", "cents_0", "cents_1")),
        F.coalesce(F.sum(F.when(both, F.col("cents_1") - whole)), F.lit(0)).cast("decimal(26,0)").alias("by_price"),
        F.coalesce(F.sum(F.when(both, fraction)), F.lit(0)).cast("decimal(26,12)").alias("fractions"),
    )
    effects = sums.select(
        segment,
        "cents_0",
        "cents_1",
        F.round(F.col("by_price") - F.col("fractions"), 0).cast(_WHOLE).alias("price"),
        ((F.col("units_1") - F.col("units_0")) * F.col("cents_0")).cast(_WHOLE).alias("moved"),
        "units_0",
    )
    quantity = F.when(F.col("units_0") > 0, rounded_quotient("moved", "units_0")).otherwise(F.lit(0)).cast(_WHOLE)
    effects = effects.withColumn("quantity", quantity)
    rest = F.col("cents_1") - F.col("cents_0") - F.col("price") - F.col("quantity")
    named = {f"y{y0}": F.col("cents_0"), f"y{y1}": F.col("cents_1"), "price_effect": F.col("price"), "quantity_effect": F.col("quantity"), "mix_effect": rest}
    return effects.select(segment, *((value.cast(_WHOLE) * F.expr("0.01BD")).cast("decimal(38,2)").alias(name) for name, value in named.items()))
