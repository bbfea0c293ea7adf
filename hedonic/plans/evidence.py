"""Evidence around the prices: comparable sales and the history of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import trimmed
from hedonic.operators.cleaning import contents_digest
from hedonic.operators.comparables import nearest_rows
from hedonic.plans.common import Inputs
from hedonic.sources.tables import KEY, LABEL
from hedonic.streaming.history import listing_periods


def comparable_sales(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` sales closest in living area to each home, of its quality and in its neighbourhood.

    Neighbourhoods compare without case and edge space. Re-sent copies of a sale count once,
    corrected versions separately. A home without comparable sales has no row.
    """
    inp = Inputs(spark, data_dir)
    group = [F.lower(trimmed(F.col("Neighborhood"))).alias("place"), "OverallQual", "GrLivArea"]
    sales = (inp.sales.select(KEY, LABEL, *group, contents_digest(inp.sales).alias("_contents"))
             .filter(F.col(LABEL).isNotNull()).distinct().drop("_contents"))
    homes = inp.homes.select(KEY, *group).distinct()
    found = nearest_rows(homes, sales, ["place", "OverallQual"], "GrLivArea", [KEY, LABEL], k)
    difference = F.col("near.GrLivArea").cast("long") - F.col("GrLivArea")
    return found.select(KEY, "rank", F.col(f"near.{KEY}").alias("sale_id"), F.col(f"near.{LABEL}").alias("sale_price"),
                        difference.try_cast("int").alias("area_difference"))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of each listing with the period in which it held."""
    inp = Inputs(spark, data_dir)
    return listing_periods(inp.feed, inp.scoring_homes())
