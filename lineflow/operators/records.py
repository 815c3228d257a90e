"""Record parsers: raw text lines in, typed and validated records out.

Each parser keeps every input row and adds a ``valid`` flag instead of failing
on the first bad line, so a job can route rejects to a quarantine table while
the good rows flow on. All of them are column projections (no shuffle, no
Python) and accept batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.functions.parsing import day_month_year_or_null, int32_or_null, java_split_fields, starts_with_prefix


def id_value_columns(line: Column) -> tuple[Column, Column, Column]:
    """``(valid, id, value)`` for an ``id,value`` line; id and value null when invalid."""
    return _id_value_from(java_split_fields(line))


def _id_value_from(fields: Column) -> tuple[Column, Column, Column]:
    parsed_id = int32_or_null(fields[0])
    valid = F.coalesce((F.size(fields) >= 2) & parsed_id.isNotNull(), F.lit(False))
    return valid, F.when(valid, parsed_id), F.when(valid, fields[1])


def parse_id_value(lines: DataFrame, value_name: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Parse ``<int id>,<text>`` lines: field 1 is the id, field 2 the value.

    Later fields are ignored and trailing empty fields are dropped first, so
    ``"1,"`` and ``"1"`` are invalid while ``"1,,x"`` gives an empty value.
    The fields are split once per line and shared by every output column.
    """
    split = lines.select(*keep, java_split_fields(F.col("line")).alias("_fields"))
    valid, parsed_id, value = _id_value_from(F.col("_fields"))
    return split.select(*keep, valid.alias("valid"), parsed_id.alias("id"), value.alias(value_name))


def valid_id_values(lines: DataFrame, value_name: str) -> DataFrame:
    """Only the valid ``(id, value_name)`` records of ``id,value`` lines."""
    return parse_id_value(lines, value_name, keep=()).where("valid").select("id", value_name)


def sales_columns(line: Column) -> dict[str, Column]:
    """Typed columns of a ``date,month,category,product,profit`` line.

    The date is not read. ``month``, ``category`` and ``product`` are kept as
    written; ``profit`` must be a 32-bit int. All are null when invalid.
    """
    return _sales_from(java_split_fields(line))


def _sales_from(fields: Column, all_valid: bool = False) -> dict[str, Column]:
    """The columns of a line's fields. With ``all_valid``, the lines were checked before and aren't for each column."""
    # A line of fewer than five fields has no profit.
    profit = int32_or_null(F.get(fields, F.lit(4)))
    valid = profit.isNotNull()
    columns = {
        "month": F.get(fields, F.lit(1)),
        "category": F.get(fields, F.lit(2)),
        "product": F.get(fields, F.lit(3)),
        "profit": profit,
        "cnt": F.lit(1),
    }
    return {"valid": valid} | {name: c if all_valid else F.when(valid, c) for name, c in columns.items()}


def parse_sales(lines: DataFrame, keep: tuple[str, ...] = ("seq",), only_valid: bool = False) -> DataFrame:
    """Parse sales lines into month, category, product, int profit and a count of one.

    The fields are split once per line and shared by every output column. With
    ``only_valid``, other lines are dropped first: a filter on the parsed
    columns would split the line again for each of them.
    """
    split = lines.select(*keep, java_split_fields(F.col("line")).alias("_fields"))
    if only_valid:
        split = split.where(_sales_from(F.col("_fields"))["valid"])
    cols = _sales_from(F.col("_fields"), only_valid)
    return split.select(*keep, *[c.alias(name) for name, c in cols.items()])


def valid_sales(lines: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Only the valid sales records, with ``profit`` widened to 64 bits for summing."""
    return parse_sales(lines, keep, only_valid=True).select(
        *keep, "month", "category", "product", F.col("profit").cast("bigint").alias("profit")
    )


def parse_dated_sales(lines: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Parse sales lines with their date: ``keep, valid, sale_date, month, category, product, profit``.

    Here a line is valid only if its first field is also a real date, ``dd-MM-yyyy``.
    """
    split = lines.select(*keep, java_split_fields(F.col("line")).alias("_fields"))
    sale_date = day_month_year_or_null(F.col("_fields")[0])
    cols = _sales_from(F.col("_fields"))
    dated = split.select(*keep, (cols["valid"] & sale_date.isNotNull()).alias("valid"), sale_date.alias("sale_date"), "_fields")
    return dated.select(*keep, "valid", "sale_date", *[cols[name].alias(name) for name in ("month", "category", "product", "profit")])


def parse_int_lines(lines: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Parse each whole line as a 32-bit int: ``seq, valid, n``."""
    n = int32_or_null(F.col("line"))
    return lines.select(*keep, n.isNotNull().alias("valid"), n.alias("n"))


def parity(n: Column) -> Column:
    """``"even"`` when ``n`` is divisible by 2, else ``"odd"`` (``-3 % 2`` is ``-1``)."""
    return F.when(n % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))


def parity_filter(lines: DataFrame) -> DataFrame:
    """Valid integer lines with their parity; invalid lines are dropped."""
    return parse_int_lines(lines).where("valid").select("seq", "n", parity(F.col("n")).alias("parity"))


def prefix_filter(lines: DataFrame, prefix: str = "N", column: str = "line") -> DataFrame:
    """Keep the rows whose text starts with ``prefix`` exactly as written."""
    return lines.where(starts_with_prefix(F.col(column), prefix))


def pair_with_one(lines: DataFrame, column: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Each non-null line, unsplit, as a ``(word, 1)`` record ready for counting."""
    return lines.where(F.col(column).isNotNull()).select(
        *keep, F.col(column).alias("word"), F.lit(1).alias("cnt")
    )


# Validity of a raw line, per kind of table.
def _id_value_valid(line: Column) -> Column:
    return id_value_columns(line)[0]


def _sales_valid(line: Column) -> Column:
    return sales_columns(line)["valid"]


def _int_valid(line: Column) -> Column:
    return int32_or_null(line).isNotNull()


LINE_RULES = {"id_value": _id_value_valid, "sales": _sales_valid, "int": _int_valid}


def invalid_lines(lines: DataFrame, rule: str, source: str) -> DataFrame:
    """Rows that ``rule`` rejects, as ``source, seq, line`` for quarantine."""
    ok = LINE_RULES[rule](F.col("line"))
    return lines.where(~F.coalesce(ok, F.lit(False))).select(
        F.lit(source).alias("source"), "seq", "line"
    )
