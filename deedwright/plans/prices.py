"""Exact and approximate price quartiles, and quartile-based price categories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.sales import band, is_usable
from deedwright.operators.lookup import lookup
from deedwright.operators.ordering import with_cumulative_spans
from deedwright.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    histogram,
    compute_quartile_cuts,
)
from deedwright.operators.sketches import estimate_quantiles, build_quantile_sketches
from deedwright.runtime import (
    checkpoint,
    literal_table,
    materialize_with_stats,
    new_work_dir,
)
from deedwright.sources.lines import read_numbered_lines
from deedwright.sources.register_csv import parse_sales
from deedwright.sources.store import Store
from deedwright.sources.tables import read_usable_sales, table_path

FIVE_NUMBER_SUMMARY = {"min_price": 0.0, **QUARTILES, "max_price": 1.0}
# The rank error of an approximate quartile is at most the sale count divided by this value.
_RANK_ACCURACY = 10_000


def price_category(sales: DataFrame, weight: str = "1") -> Column:
    """Return the price bucket (0 to 3) based on the exact price quartiles of ``sales``."""
    return band("price", compute_quartile_cuts(sales, "price", weight))


def price_statistics(weight: str = "1") -> list[Column]:
    """Return aggregate expressions for the minimum, weighted mean and maximum price."""
    return [
        F.expr("min(price) AS min_price"),
        F.expr(f"sum({weight} * price) / sum({weight}) AS mean_price"),
        F.expr("max(price) AS max_price"),
    ]


def summarise_prices(sales: DataFrame, output: str) -> DataFrame:
    """Publish and return ``summaries``: one bounded-size price sketch per county and year."""
    sales_with_year = sales.withColumn("sale_year", F.year("sale_date"))
    store = Store(sales.sparkSession, output)
    store.publish(
        {
            "summaries": build_quantile_sketches(
                sales_with_year, "price", ["county", "sale_year"]
            )
        }
    )
    return store.latest("summaries")


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and exact minimum, quartiles and maximum of usable sale prices."""
    prices = histogram(read_usable_sales(spark, data_dir), ["price"])
    return exact_quantiles(prices, "price", FIVE_NUMBER_SUMMARY).withColumnRenamed(
        "weight", "sale_count"
    )


def price_quartiles_by_county_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles per county and type. County rollup rows have a null type."""
    prices = (
        read_usable_sales(spark, data_dir)
        .groupingSets(
            [("county", "property_type", "price"), ("county", "price")],
            "county",
            "property_type",
            "price",
        )
        .agg(F.expr("count(*) AS weight"))
    )
    quartiles = exact_quantiles(
        prices, "price", FIVE_NUMBER_SUMMARY, ["county", "property_type"]
    )
    return quartiles.withColumnRenamed("weight", "sale_count")


def price_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise counts and prices per price category and type. Rollup rows have a null type."""
    prices = checkpoint(
        histogram(read_usable_sales(spark, data_dir), ["property_type", "price"])
    )
    return (
        prices.withColumn("price_category", price_category(prices, weight="weight"))
        .groupingSets(
            [("price_category", "property_type"), ("price_category",)],
            "price_category",
            "property_type",
        )
        .agg(F.expr("sum(weight) AS sale_count"), *price_statistics(weight="weight"))
    )


def price_category_within_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale a price bucket overall and, to control for inflation, within its year."""
    sales = read_usable_sales(spark, data_dir).selectExpr(
        "transaction_id", "price", "year(sale_date) AS sale_year"
    )
    prices = checkpoint(histogram(sales, ["sale_year", "price"]))
    overall_category = price_category(prices, weight="weight")
    yearly_quartiles = materialize_with_stats(
        exact_quantiles(prices, "price", QUARTILES, ["sale_year"])
    )
    return lookup(sales, yearly_quartiles, ["sale_year"]).select(
        *sales.columns,
        overall_category.alias("price_category"),
        band("price", QUARTILES).alias("year_category"),
    )


def file_order_profile(
    spark: SparkSession, data_dir: str, slices: int = 10
) -> DataFrame:
    """Compute the date range and median price of equal-sized register slices in file order.

    This shows the sampling bias introduced by taking only the first lines.
    """
    lines = read_numbered_lines(spark, table_path(data_dir, "register_lines"))
    # Rank only the line IDs that start a slice. The lines themselves are never shuffled.
    is_slice_start = (
        f"span_start = 0 OR ({slices} * (span_start - 1)) DIV total"
        f" < ({slices} * (span_end - 1)) DIV total"
    )
    ranked = with_cumulative_spans(
        lines.select("line_id"), ["line_id"], wanted=is_slice_start
    )
    start_rows = sorted(ranked.collect())
    end_offsets = [row.span_start for row in start_rows[1:]] + [
        row.total for row in start_rows[-1:]
    ]
    slice_sizes = literal_table(
        spark,
        (
            (bucket_id, slices * row.span_start // row.total, end - row.span_start)
            for bucket_id, (row, end) in enumerate(zip(start_rows, end_offsets), 1)
        ),
        "opened int, slice_no int, line_count bigint",
    )
    bucket_id = band("line_id", [f"{row.line_id}L" for row in start_rows])
    prices = checkpoint(
        parse_sales(lines, keep=["line_id"])
        .filter(is_usable())
        .groupBy(bucket_id.alias("opened"), "price")
        .agg(
            F.expr("count(*) AS weight"),
            F.expr("min(sale_date) AS first_sale"),
            F.expr("max(sale_date) AS last_sale"),
        )
    )
    date_ranges = prices.groupBy("opened").agg(
        F.expr("min(first_sale) AS first_sale"), F.expr("max(last_sale) AS last_sale")
    )
    medians = exact_quantiles(prices, "price", {"median_price": 0.5}, ["opened"])
    return slice_sizes.join(
        medians.join(date_ranges, "opened"), "opened", "left"
    ).selectExpr(
        "slice_no",
        "line_count",
        "coalesce(weight, 0) AS sale_count",
        "first_sale",
        "last_sale",
        "median_price",
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles in one pass. Each is an observed price with a bounded rank error."""
    quartiles = F.percentile_approx("price", list(QUARTILES.values()), _RANK_ACCURACY)
    return (
        read_usable_sales(spark, data_dir)
        .agg(F.expr("count(*) AS sale_count"), quartiles.alias("cuts"))
        .selectExpr("*", f"explode(sequence(1, {len(QUARTILES)})) AS quartile")
        .selectExpr("quartile", "sale_count", "element_at(cuts, quartile) AS price")
    )


def approx_quartile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles over a cube of county and year, using only the stored sketches."""
    sales = read_usable_sales(spark, data_dir)
    summaries = summarise_prices(sales, new_work_dir(spark, "price-summaries"))
    return estimate_quantiles(summaries.cube("county", "sale_year"), QUARTILES)
