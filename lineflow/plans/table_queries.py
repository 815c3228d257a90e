"""Batch queries over the line tables of one data folder.

Each function takes a session and the folder that holds the tables and returns
a DataFrame; nothing is collected. The ``*_SQL`` constants beside them state
the same results in DuckDB SQL over views named after the tables, and the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.operators import aggregates, joins, records, running
from lineflow.plans.sql_rules import (
    sql_ints,
    sql_locations,
    sql_persons,
    sql_sales,
    sql_valid_sales,
    sql_fields,
    sql_id_values,
    sql_int32,
)
from lineflow.sources.tables import read_table

# --- inputs ---------------------------------------------------------------


def persons(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ``(id, name)`` records of person_lines."""
    return records.valid_id_values(read_table(spark, folder, "person_lines"), "name")


def locations(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ``(id, location)`` records of location_lines."""
    return records.valid_id_values(read_table(spark, folder, "location_lines"), "location")


def sales(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales records of profit_lines: ``seq, month, category, product, profit``."""
    return records.valid_sales(read_table(spark, folder, "profit_lines"))


# --- line filters and parsers ---------------------------------------------


def prefix_filter(spark: SparkSession, folder: str, prefix: str = "N") -> DataFrame:
    """Name lines starting with ``prefix`` exactly as written: ``seq, line``."""
    return records.prefix_filter(read_table(spark, folder, "word_lines"), prefix).select("seq", "line")


PREFIX_FILTER_SQL = "SELECT seq, line FROM word_lines WHERE line IS NOT NULL AND starts_with(line, 'N')"


def pair_with_one(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null name line as ``seq, word, cnt=1``; the line is never split."""
    return records.pair_with_one(read_table(spark, folder, "word_lines"))


PAIR_WITH_ONE_SQL = "SELECT seq, line AS word, 1::INTEGER AS cnt FROM word_lines WHERE line IS NOT NULL"


def parse_id_value(spark: SparkSession, folder: str) -> DataFrame:
    """Both join inputs parsed: ``side, seq, valid, id, value``."""
    person = records.parse_id_value(read_table(spark, folder, "person_lines")).select(F.lit("person").alias("side"), "*")
    location = records.parse_id_value(read_table(spark, folder, "location_lines")).select(F.lit("location").alias("side"), "*")
    return person.unionByName(location)


PARSE_ID_VALUE_SQL = f"""
SELECT 'person' AS side, seq, valid, id, value FROM {sql_id_values('person_lines', 'value')}
UNION ALL
SELECT 'location' AS side, seq, valid, id, value FROM {sql_id_values('location_lines', 'value')}
"""


def parse_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line parsed: ``seq, valid, month, category, product, profit, cnt``."""
    return records.parse_sales(read_table(spark, folder, "profit_lines"))


PARSE_SALES_SQL = f"SELECT * FROM {sql_sales()}"


def parse_int_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every number line parsed as a whole 32-bit int: ``seq, valid, n``."""
    return records.parse_int_lines(read_table(spark, folder, "number_lines"))


PARSE_INT_LINES_SQL = f"SELECT * FROM {sql_ints()}"


def parity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Valid number lines classified ``even`` or ``odd``: ``seq, n, parity``."""
    return records.parity_filter(read_table(spark, folder, "number_lines"))


PARITY_FILTER_SQL = f"""
SELECT seq, n, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS parity
FROM {sql_ints()} WHERE valid
"""


def invalid_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line its table's parsing rule rejects: ``source, seq, line``."""
    parts = [
        records.invalid_lines(read_table(spark, folder, "person_lines"), "id_value", "person_lines"),
        records.invalid_lines(read_table(spark, folder, "location_lines"), "id_value", "location_lines"),
        records.invalid_lines(read_table(spark, folder, "profit_lines"), "sales", "profit_lines"),
        records.invalid_lines(read_table(spark, folder, "number_lines"), "int", "number_lines"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _sql_invalid(table: str, valid: str) -> str:
    return f"SELECT '{table}' AS source, seq, line FROM {table} WHERE NOT coalesce({valid}, false)"


_ID_VALUE_OK = f"len({sql_fields('line')}) >= 2 AND {sql_int32(sql_fields('line') + '[1]')} IS NOT NULL"
_SALES_OK = f"len({sql_fields('line')}) >= 5 AND {sql_int32(sql_fields('line') + '[5]')} IS NOT NULL"
_INT_OK = f"{sql_int32('line')} IS NOT NULL"

INVALID_LINE_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _sql_invalid("person_lines", _ID_VALUE_OK),
        _sql_invalid("location_lines", _ID_VALUE_OK),
        _sql_invalid("profit_lines", _SALES_OK),
        _sql_invalid("number_lines", _INT_OK),
    ]
)

# --- grouped totals ---------------------------------------------------------


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total profit of valid sales per month: ``month, profit_sum``."""
    return aggregates.group_sum(sales(spark, folder), ["month"], "profit", "profit_sum")


GROUP_SUM_SQL = f"SELECT month, sum(profit)::BIGINT AS profit_sum FROM {sql_valid_sales()} GROUP BY month"


def group_sum_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Total profit of valid sales per month and category."""
    return aggregates.group_sum(sales(spark, folder), ["month", "category"], "profit", "profit_sum")


GROUP_SUM_MULTI_KEY_SQL = (
    f"SELECT month, category, sum(profit)::BIGINT AS profit_sum FROM {sql_valid_sales()} GROUP BY month, category"
)


def monthly_profit_final_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One final row per month: totals, average, first category/product, latest category."""
    return aggregates.key_summary(sales(spark, folder))


MONTHLY_PROFIT_FINAL_SQL = f"""
SELECT month, sum(profit)::BIGINT AS profit_sum, count(*)::BIGINT AS cnt,
       sum(profit)::DOUBLE / count(*) AS avg_profit,
       arg_min(category, seq) AS first_category, arg_min(product, seq) AS first_product,
       arg_max(category, seq) AS last_category
FROM {sql_valid_sales()} GROUP BY month
"""

# --- joins ------------------------------------------------------------------


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Matching ``(id, name, location)`` pairs of valid persons and locations."""
    return joins.equi_join(persons(spark, folder), locations(spark, folder), "inner")


def join_left_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid person with each matching location, or the text NULL."""
    return joins.equi_join(persons(spark, folder), locations(spark, folder), "left")


def join_right_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid location with each matching person name, or the text NULL."""
    return joins.equi_join(persons(spark, folder), locations(spark, folder), "right")


def join_full_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid person and location, matched on id or filled with NULL."""
    return joins.equi_join(persons(spark, folder), locations(spark, folder), "full")


def join_hinted(spark: SparkSession, folder: str, hint: str = "broadcast") -> DataFrame:
    """The inner join under a strategy hint; the rows never depend on the hint."""
    return joins.equi_join(persons(spark, folder), locations(spark, folder), "inner", hint=hint)


JOIN_INNER_SQL = f"SELECT p.id, p.name, l.location FROM {sql_persons()} p JOIN {sql_locations()} l ON p.id = l.id"
JOIN_LEFT_OUTER_SQL = (
    f"SELECT p.id, p.name, coalesce(l.location, 'NULL') AS location "
    f"FROM {sql_persons()} p LEFT JOIN {sql_locations()} l ON p.id = l.id"
)
JOIN_RIGHT_OUTER_SQL = (
    f"SELECT l.id, coalesce(p.name, 'NULL') AS name, l.location "
    f"FROM {sql_persons()} p RIGHT JOIN {sql_locations()} l ON p.id = l.id"
)
JOIN_FULL_OUTER_SQL = (
    f"SELECT coalesce(p.id, l.id) AS id, coalesce(p.name, 'NULL') AS name, coalesce(l.location, 'NULL') AS location "
    f"FROM {sql_persons()} p FULL JOIN {sql_locations()} l ON p.id = l.id"
)

# --- running aggregates, batch form ----------------------------------------


def running_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """For every non-null name line, the running count of that exact line: ``seq, word, cnt``."""
    words = records.pair_with_one(read_table(spark, folder, "word_lines"))
    return running.running_count(words)


RUNNING_COUNT_SQL = """
SELECT seq, line AS word,
       count(*) OVER (PARTITION BY line ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cnt
FROM word_lines WHERE line IS NOT NULL
"""


def running_sum_batch(spark: SparkSession, folder: str) -> DataFrame:
    """For every valid sales line, its month's running profit sum with the first category and product."""
    return running.running_sum(sales(spark, folder))


def running_reduce_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Running profit sum and count per month, keeping the first category and product."""
    return running.running_reduce(sales(spark, folder))


def running_fold_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Running profit sum and count per month from zero, with the row's own (latest) category."""
    return running.running_fold(sales(spark, folder))


def running_avg_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Running average profit per month for every valid sales line."""
    return running.running_average(sales(spark, folder))


_W = "(PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

RUNNING_REDUCE_SQL = f"""
SELECT seq, month, first_value(category) OVER {_W} AS category, first_value(product) OVER {_W} AS product,
       sum(profit) OVER {_W}::BIGINT AS profit_sum, count(*) OVER {_W}::BIGINT AS cnt
FROM {sql_valid_sales()}
"""
RUNNING_SUM_SQL = f"""
SELECT seq, month, first_value(category) OVER {_W} AS category, first_value(product) OVER {_W} AS product,
       sum(profit) OVER {_W}::BIGINT AS profit_sum
FROM {sql_valid_sales()}
"""
RUNNING_FOLD_SQL = f"""
SELECT seq, month, category, sum(profit) OVER {_W}::BIGINT AS profit_sum, count(*) OVER {_W}::BIGINT AS cnt
FROM {sql_valid_sales()}
"""
RUNNING_AVG_SQL = f"""
SELECT seq, month, count(*) OVER {_W}::BIGINT AS cnt,
       (sum(profit) OVER {_W})::DOUBLE / (count(*) OVER {_W}) AS avg_profit
FROM {sql_valid_sales()}
"""
MONTHLY_AVG_SQL = f"""
SELECT seq, month, (sum(profit) OVER {_W})::DOUBLE / (count(*) OVER {_W}) AS avg_profit
FROM {sql_valid_sales()}
"""

# --- join sizing -------------------------------------------------------------


def join_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: valid person lines, valid location lines and the joined rows they make.

    Sizes a join before running it: ids whose ``joined_rows`` dwarf the rest
    are the hot keys that adaptive skew splitting will have to break up. Both
    sides are counted per id first (partial aggregation), so the full join
    here is between one row per id on each side.
    """
    person_counts = persons(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("person_rows"))
    location_counts = locations(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("location_rows"))
    both = person_counts.join(location_counts, "id", "full")
    p = F.coalesce(F.col("person_rows"), F.lit(0))
    q = F.coalesce(F.col("location_rows"), F.lit(0))
    return both.select("id", p.alias("person_rows"), q.alias("location_rows"), (p * q).alias("joined_rows"))


JOIN_KEY_PROFILE_SQL = f"""
WITH p AS (SELECT id, count(*) AS c FROM {sql_persons()} GROUP BY id),
     l AS (SELECT id, count(*) AS c FROM {sql_locations()} GROUP BY id)
SELECT coalesce(p.id, l.id) AS id, coalesce(p.c, 0)::BIGINT AS person_rows, coalesce(l.c, 0)::BIGINT AS location_rows,
       (coalesce(p.c, 0) * coalesce(l.c, 0))::BIGINT AS joined_rows
FROM p FULL JOIN l ON p.id = l.id
"""
