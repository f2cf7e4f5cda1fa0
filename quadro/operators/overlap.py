"""Companies that load months have in common, estimated from one small sketch per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions import cleaning as C
from quadro.schemas import LOAD_MONTH

#: A sketch keeps up to 2**14 hashes (128 kB).  The standard error is below 0.8 % of the companies two months hold together.
SKETCH_BITS = 14


def month_overlap(raw_companies: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Per pair of months ``(month_a, month_b, est_shared, est_total)``, pairs that share nothing included.

    The rows are read once, for one theta sketch per month, combined before
    the shuffle.  Pairs are then formed from the sketches: each month is
    handed to the numbers of all later months and joined to them by number.
    """
    companies = raw_companies.select(LOAD_MONTH, C.blank_to_null("cnpj").alias("cnpj"))
    sketches = companies.groupBy(LOAD_MONTH).agg(F.theta_sketch_agg("cnpj", sketch_bits).alias("sketch"))
    by_month = Window.orderBy(LOAD_MONTH)
    numbered = sketches.select(F.col(LOAD_MONTH).alias("month"), "sketch", F.row_number().over(by_month).alias("number"), F.lead(LOAD_MONTH).over(by_month).alias("next"))
    later = numbered.select(F.col("month").alias("month_b"), F.col("sketch").alias("sketch_b"), "number")
    total = F.count(F.lit(1)).over(Window.partitionBy())
    earlier = numbered.withColumn("months", total).where("next IS NOT NULL")
    earlier = earlier.select(F.col("month").alias("month_a"), F.col("sketch").alias("sketch_a"), F.explode(F.sequence(F.col("number") + 1, F.col("months").cast("int"))).alias("number"))
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    together = F.theta_sketch_estimate(F.theta_union("sketch_a", "sketch_b", sketch_bits))
    return earlier.join(later, "number").select("month_a", "month_b", shared.alias("est_shared"), together.alias("est_total"))
