"""Checks delivered files for missing, repeated and contradicting lines, before other jobs use them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.sources.tables import read_table
from lineflow.workspace import run_folder, stored

FILE_TABLES = ("word_lines", "person_lines", "location_lines", "profit_lines", "number_lines")

# Missing numbers are listed in steps of this many, so that no row holds a whole file's.
STEP = 65536


# Lines travel in runs of this many numbers of a file, which pack well and leave no file to one task.
RUN = 4096


def delivered_lines(rows: DataFrame) -> DataFrame:
    """``source, src, line_no, copies, conflicting``: how often each line was delivered, and whether its texts differ."""
    runs = rows.withColumn("_run", F.floor(F.col("line_no") / RUN)).repartition("source", "src", "_run")
    copies, texts = F.count("*"), F.count("line")
    differ = F.coalesce(F.min("line") != F.max("line"), F.lit(False)) | ((texts > 0) & (texts < copies))
    # The number first, as whole numbers sort faster than names.
    lines = runs.groupBy("line_no", "src", "source", "_run").agg(copies.alias("copies"), differ.alias("conflicting"))
    return lines.select("source", "src", "line_no", "copies", "conflicting")


def missing_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``source, src, line_no`` of the numbers from 1 to a file's last line that it has no line for.

    Files without such numbers are set aside first, so that their lines stay where they are.
    """
    files = stored(files.where("missing_cnt > 0").select("source", "src", "last_line"), "incomplete-files")
    lines = lines.join(files, ["source", "src"], "left_semi")
    firsts = F.sequence(*[c.cast("long") for c in (F.lit(1), F.col("last_line"), F.lit(STEP))])
    steps = files.select("source", "src", "last_line", F.explode(firsts).alias("_first"))
    last = F.least(F.col("_first") + STEP - 1, F.col("last_line"))
    numbers = F.sequence(F.col("_first").cast("int"), last.cast("int"))
    expected = steps.select("source", "src", F.explode(numbers).alias("line_no"))
    return expected.join(lines, ["source", "src", "line_no"], "left_anti")


def file_delivery_audit_job(rows: DataFrame, issues: str) -> DataFrame:
    """One row per file: ``source, src, row_cnt, line_cnt, last_line, missing_cnt, repeated_cnt, conflicting_cnt``.

    ``rows`` has ``source, src, line_no, line``. Rows with one ``src`` and
    ``line_no`` are deliveries of one line; they conflict if their texts differ
    in any way. Every missing and every conflicting line is written to
    ``issues`` as ``source, src, line_no``, in a folder for each kind.
    """
    lines = stored(delivered_lines(rows), "delivered-lines")
    last = F.greatest(F.max("line_no"), F.lit(0))
    files = lines.groupBy("source", "src").agg(
        F.sum("copies").alias("row_cnt"),
        F.count("*").alias("line_cnt"),
        F.max("line_no").alias("last_line"),
        (last - F.count_if(F.col("line_no") >= 1)).alias("missing_cnt"),
        F.count_if(F.col("copies") > 1).alias("repeated_cnt"),
        F.count_if("conflicting").alias("conflicting_cnt"),
    )
    files = stored(files, "audited-files")
    conflicts = lines.where("conflicting").select("source", "src", "line_no", F.lit("conflicting").alias("issue"))
    found = missing_lines(lines, files).withColumn("issue", F.lit("missing")).unionByName(conflicts)
    found.write.mode("overwrite").partitionBy("issue").parquet(issues)
    return files


def file_delivery_audit_over(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of all files behind the five line tables."""
    tables = [read_table(spark, folder, name).select(F.lit(name).alias("source"), "src", "line_no", "line") for name in FILE_TABLES]
    return file_delivery_audit_job(reduce(DataFrame.unionByName, tables), run_folder(spark, "delivery-audit") + "/issues")


_ALL_FILES = " UNION ALL ".join(f"SELECT '{name}' AS source, src, line_no, line FROM {name}" for name in FILE_TABLES)

FILE_DELIVERY_AUDIT_SQL = f"""
SELECT source, src, sum(n)::BIGINT AS row_cnt, count(*)::BIGINT AS line_cnt, max(line_no)::INTEGER AS last_line,
       (greatest(max(line_no), 0) - count(*) FILTER (line_no >= 1))::BIGINT AS missing_cnt,
       count(*) FILTER (n > 1)::BIGINT AS repeated_cnt, count(*) FILTER (texts > 1)::BIGINT AS conflicting_cnt
FROM (SELECT source, src, line_no, count(*) AS n, count(DISTINCT line) + max((line IS NULL)::INTEGER) AS texts
      FROM ({_ALL_FILES}) GROUP BY ALL)
GROUP BY source, src
"""
