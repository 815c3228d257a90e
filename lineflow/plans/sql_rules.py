"""DuckDB expressions that restate the parsing rules, for checking queries.

The checks register each table as a view under its own name and run a query's
SQL twin beside the Spark query. These helpers spell the shared rules (field
splitting and the 32-bit integer test) once, from the same digit table the
Spark code uses, so every SQL twin applies exactly the same rules.
"""

from __future__ import annotations

from lineflow.functions.parsing import decimal_digit_table


def sql_ascii_digits(expr: str) -> str:
    source, target = decimal_digit_table()
    return f"translate({expr}, '{source}', '{target}')"


def sql_int32(expr: str) -> str:
    """The 32-bit int spelled by ``expr``, or NULL."""
    normal = sql_ascii_digits(expr)
    return f"(CASE WHEN regexp_full_match({normal}, '[+-]?[0-9]+') THEN TRY_CAST({normal} AS INTEGER) END)"


def sql_fields(line: str) -> str:
    """Comma-separated fields with trailing empty fields dropped."""
    return f"string_split(regexp_replace({line}, ',+$', ''), ',')"


def sql_id_values(table: str, value_name: str, keep: str = "seq") -> str:
    """``keep, valid, id, <value_name>`` for every row of an ``id,value`` table."""
    return f"""(
  SELECT {keep}, coalesce(len(fl) >= 2 AND pid IS NOT NULL, false) AS valid,
         CASE WHEN len(fl) >= 2 AND pid IS NOT NULL THEN pid END AS id,
         CASE WHEN len(fl) >= 2 AND pid IS NOT NULL THEN fl[2] END AS {value_name}
  FROM (SELECT {keep}, fl, {sql_int32('fl[1]')} AS pid
        FROM (SELECT {keep}, {sql_fields('line')} AS fl FROM {table}))
)"""


def sql_sales(table: str = "profit_lines", keep: str = "seq") -> str:
    """``keep, valid, month, category, product, profit, cnt`` for every sales row."""
    ok = "(len(fl) >= 5 AND pr IS NOT NULL)"
    return f"""(
  SELECT {keep}, coalesce({ok}, false) AS valid,
         CASE WHEN {ok} THEN fl[2] END AS month,
         CASE WHEN {ok} THEN fl[3] END AS category,
         CASE WHEN {ok} THEN fl[4] END AS product,
         CASE WHEN {ok} THEN pr END AS profit,
         CASE WHEN {ok} THEN 1 END::INTEGER AS cnt
  FROM (SELECT {keep}, fl, {sql_int32('fl[5]')} AS pr
        FROM (SELECT {keep}, {sql_fields('line')} AS fl FROM {table}))
)"""


def sql_dated_sales(table: str, keep: str) -> str:
    """``keep, sale_date, month, category, product, profit`` of rows with a valid profit and a real date."""
    return f"""(
  SELECT * FROM (
    SELECT {keep}, CASE WHEN regexp_full_match(fl[1], '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                        THEN CAST(try_strptime(fl[1], '%d-%m-%Y') AS DATE) END AS sale_date,
           fl[2] AS month, fl[3] AS category, fl[4] AS product, {sql_int32('fl[5]')} AS profit
    FROM (SELECT {keep}, {sql_fields('line')} AS fl FROM {table}) WHERE len(fl) >= 5
  ) WHERE sale_date IS NOT NULL AND profit IS NOT NULL
)"""


def sql_valid_sales(table: str = "profit_lines") -> str:
    """Valid sales rows only: ``seq, month, category, product, profit BIGINT``."""
    return f"(SELECT seq, month, category, product, profit::BIGINT AS profit FROM {sql_sales(table)} WHERE valid)"


def sql_ints(table: str = "number_lines") -> str:
    """``seq, valid, n`` for every row of an integer-line table."""
    return f"(SELECT seq, n IS NOT NULL AS valid, n FROM (SELECT seq, {sql_int32('line')} AS n FROM {table}))"


def sql_persons() -> str:
    return f"(SELECT id, name FROM {sql_id_values('person_lines', 'name')} WHERE valid)"


def sql_locations() -> str:
    return f"(SELECT id, location FROM {sql_id_values('location_lines', 'location')} WHERE valid)"
