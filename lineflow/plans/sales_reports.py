"""Batch reports and loads over raw sales lines: by sale month, by product, and as a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.operators import records
from lineflow.plans.sql_rules import sql_dated_sales, sql_valid_sales
from lineflow.sources.tables import read_table
from lineflow.workspace import run_folder, stored

# --- profit by the month of the sale date ------------------------------------------


def with_issue(lines: DataFrame, late_days: int = 14) -> DataFrame:
    """Sales lines with their ``sale_date`` and ``profit``, and an ``issue`` where there is one.

    ``invalid``: no valid profit or no real date. ``mistyped``: dated after the
    day the line landed, or, where that is unknown, after the last day any line
    landed. ``late``: landed ``late_days`` or more days after the sale.
    """
    last_day = lines.select(F.to_date(F.max("landed_at"))).scalar()
    sales = records.parse_dated_sales(lines, keep=("seq", "line", "landed_at"))
    landed = F.to_date("landed_at")
    issue = (
        F.when(~F.col("valid"), "invalid")
        .when(F.col("sale_date") > F.coalesce(landed, last_day), "mistyped")
        .when(F.date_diff(landed, "sale_date") >= late_days, "late")
    )
    return sales.select("seq", "line", "sale_date", F.col("profit").cast("bigint").alias("profit"), issue.alias("issue"))


def monthly_profit_by_sale_month_job(lines: DataFrame, issues: str, late_days: int = 14) -> DataFrame:
    """Profit per month of the sale date, with the number of late and mistyped rows in it.

    Writes ``seq, line, sale_date`` of every invalid, late and mistyped row to
    the table ``issues``, in a folder for each kind. Lines are parsed once, into
    a table that both results are read from.
    """
    sales = stored(with_issue(lines, late_days), "dated-sales")
    reported = sales.where("issue IS NOT NULL").select("seq", "line", "sale_date", "issue")
    reported.write.mode("overwrite").partitionBy("issue").parquet(issues)
    return (
        sales.where("issue IS NULL OR issue <> 'invalid'")
        .groupBy(F.date_format("sale_date", "yyyy-MM").alias("sale_month"))
        .agg(
            F.sum("profit").alias("profit_sum"),
            F.count("*").alias("cnt"),
            F.count_if(F.col("issue") == "late").alias("late_cnt"),
            F.count_if(F.col("issue") == "mistyped").alias("mistyped_cnt"),
        )
    )


def monthly_profit_by_sale_month_over(spark: SparkSession, folder: str) -> DataFrame:
    """Profit of profit_lines per month of the sale date, with late and mistyped rows counted."""
    issues = run_folder(spark, "sale-months") + "/issues"
    return monthly_profit_by_sale_month_job(read_table(spark, folder, "profit_lines"), issues)


# --- best products -------------------------------------------------------------------


def top_products(sales: DataFrame, places: int = 10) -> DataFrame:
    """The products on the first ``places`` of each month by total profit; equal totals share a place.

    Totals are ranked within each task first, so that only candidates for the
    list are shuffled, however many products a month has.
    """
    totals = sales.groupBy("month", "product").agg(F.sum("profit").alias("profit_sum"), F.count("*").alias("cnt"))
    best_first = Window.partitionBy("month").orderBy(F.desc("profit_sum"))
    ranked = totals.withColumn("place", F.rank().over(best_first)).where(F.col("place") <= places)
    return ranked.select("month", "product", "place", "profit_sum", "cnt")


def monthly_top_products_over(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's ten most profitable products in profit_lines."""
    return top_products(records.valid_sales(read_table(spark, folder, "profit_lines")))


# --- unusual profits -----------------------------------------------------------------


def exact_medians(counts: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """The median of ``value`` for each ``key``, as ``name``; ``counts`` has ``n`` for each different value."""
    whole = Window.partitionBy(key).orderBy(value)
    upto = F.sum("n").over(whole.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("n").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = counts.select(key, value, upto.alias("_upto"), total.alias("_total"))
    lower = F.min(F.when(F.col("_upto") * 2 >= F.col("_total"), F.col(value)))
    upper = F.min(F.when(F.col("_upto") * 2 > F.col("_total"), F.col(value)))
    return placed.groupBy(key).agg(((lower + upper) / 2).alias(name))


def profit_outliers(sales: DataFrame, spreads: int = 50) -> DataFrame:
    """Sales whose profit is more than ``spreads`` times the usual spread away from what their product usually earns.

    The usual profit is the product's median and the spread the median distance
    from it, taken as 1 where it is less. Both come from counts of the different
    profits, so a product with many sales costs no more than one with many prices.
    """
    counts = sales.groupBy("product", "profit").agg(F.count("*").alias("n"))
    usual = exact_medians(counts, "product", "profit", "usual_profit")
    distance = F.abs(F.col("profit") - F.col("usual_profit"))
    distances = counts.join(usual, "product").groupBy("product", distance.alias("distance")).agg(F.sum("n").alias("n"))
    limits = usual.join(exact_medians(distances, "product", "distance", "spread"), "product")
    far = sales.join(limits, "product").where(distance > spreads * F.greatest("spread", F.lit(1.0)))
    return far.select("seq", "product", F.col("profit").cast("int").alias("profit"), "usual_profit", "spread")


def profit_outliers_over(spark: SparkSession, folder: str) -> DataFrame:
    """Sales in profit_lines to review before totals are published."""
    return profit_outliers(stored(records.valid_sales(read_table(spark, folder, "profit_lines")), "valid-sales"))


# --- typed sales table ---------------------------------------------------------------


def sales_table_load_job(lines: DataFrame, output: str, quarantine: str) -> None:
    """Load each line of each file once into a typed table, however often it was delivered.

    Of several deliveries of a line (same ``src`` and ``line_no``) the one with
    the lowest ``seq`` counts. Valid sales go to ``output``, other lines to
    ``quarantine`` with their ``src`` and ``line_no``.
    """
    first = F.min(F.struct("seq", "line")).alias("first")
    delivered = lines.groupBy("src", "line_no").agg(first).select("src", "line_no", "first.*")
    parsed = records.parse_dated_sales(delivered, keep=("src", "line_no", "seq", "line")).persist()
    try:
        parsed.where("valid").drop("valid", "line").write.mode("overwrite").parquet(output)
        parsed.where("NOT valid").select("src", "line_no", "seq", "line").write.mode("overwrite").parquet(quarantine)
    finally:
        parsed.unpersist()


def sales_table_load_over(spark: SparkSession, folder: str) -> DataFrame:
    """profit_lines as a typed table with one row per line of a file."""
    work = run_folder(spark, "sales-table")
    sales_table_load_job(read_table(spark, folder, "profit_lines"), work + "/sales", work + "/quarantine")
    return spark.read.parquet(work + "/sales")


PROFIT_BY_SALE_MONTH_SQL = f"""
SELECT strftime(sale_date, '%Y-%m') AS sale_month, sum(profit)::BIGINT AS profit_sum, count(*)::BIGINT AS cnt,
       count(*) FILTER (date_diff('day', sale_date, CAST(landed_at AS DATE)) >= 14)::BIGINT AS late_cnt,
       count(*) FILTER (sale_date > CAST(coalesce(landed_at, (SELECT max(landed_at) FROM profit_lines)) AS DATE))::BIGINT
         AS mistyped_cnt
FROM {sql_dated_sales('profit_lines', 'landed_at')} GROUP BY ALL
"""

TOP_PRODUCTS_SQL = f"""
SELECT month, product, place::INTEGER AS place, profit_sum, cnt FROM (
  SELECT month, product, rank() OVER (PARTITION BY month ORDER BY sum(profit) DESC) AS place,
         sum(profit)::BIGINT AS profit_sum, count(*)::BIGINT AS cnt
  FROM {sql_valid_sales()} GROUP BY month, product
) WHERE place <= 10
"""

SALES_TABLE_SQL = f"""
SELECT src, line_no, seq, sale_date, month, category, product, profit
FROM {sql_dated_sales(
    '(SELECT src, line_no, min(seq) AS seq, arg_min(line, seq) AS line FROM profit_lines GROUP BY src, line_no)',
    'src, line_no, seq',
)}
"""

PROFIT_OUTLIERS_SQL = f"""
WITH sales AS (FROM {sql_valid_sales()}),
usual AS (SELECT product, median(profit)::DOUBLE AS usual_profit FROM sales GROUP BY product),
spreads AS (
  SELECT product, usual_profit, median(abs(profit - usual_profit))::DOUBLE AS spread FROM sales JOIN usual USING (product) GROUP BY ALL
)
SELECT seq, product, profit::INTEGER AS profit, usual_profit, spread FROM sales JOIN spreads USING (product)
WHERE abs(profit - usual_profit) > 50 * greatest(spread, 1)
"""
