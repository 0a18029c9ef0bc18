"""Geography and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import RunConfig
from churnscope.functions.columns import first_match, ts_lit


def branch_regions(branches: DataFrame) -> DataFrame:
    """Branches per exact region text (a null region is its own group)."""
    return branches.groupBy("region").agg(
        F.count(F.lit(1)).alias("branch_count"),
        F.sum("staff_count").alias("total_staff"),
        F.min("opened_date").alias("first_branch_opened"),
        F.avg("performance_rating").alias("avg_branch_rating"))


def dim_geography(territories: DataFrame, branches: DataFrame,
                  cfg: RunConfig) -> DataFrame:
    """Territories full-joined to branch regions on the lower-cased name."""
    regions = branch_regions(branches)
    t = territories.select("territory_code", "territory_name", "parent_territory")
    joined = t.join(regions, F.lower(t.territory_name) == F.lower(regions.region), "full")
    return joined.select(
        F.md5(F.coalesce("territory_code", "region", F.lit("UNKNOWN"))).alias("geography_key"),
        "territory_code", "territory_name", "parent_territory", "region",
        F.coalesce("territory_name", "region").alias("display_name"),
        F.col("branch_count").cast("bigint").alias("branch_count"),
        F.col("total_staff").cast("bigint").alias("total_staff"),
        "first_branch_opened",
        F.col("avg_branch_rating").cast("double").alias("avg_branch_rating"),
        ts_lit(cfg.run_ts).alias("updated_at"))


# Substring of the lower-cased item group -> banking category, tested in order.
PRODUCT_CATEGORIES = [
    ("loan", "Lending"),
    ("deposit", "Deposits"),
    ("card", "Cards"),
    ("insurance", "Insurance"),
    ("invest", "Investment"),
]
OTHER_CATEGORY = "Other Services"


def product_category(group_col: str = "product_group"):
    g = F.lower(F.col(group_col))
    return first_match([(g.contains(s), label) for s, label in PRODUCT_CATEGORIES],
                       OTHER_CATEGORY)


def dim_product(products: DataFrame, cfg: RunConfig) -> DataFrame:
    return products.select(
        F.md5("product_id").alias("product_key"), "product_id", "item_code",
        "product_name", "product_group",
        product_category().alias("product_category"), "standard_rate",
        ts_lit(cfg.run_ts).alias("updated_at"))
