"""Batch jobs: read line tables, compute, and write space-separated text.

Every job materializes its result once as a Parquet table in its run folder
and renders the text output from that table, so the result handed back to
the caller is read from storage instead of being recomputed, and the lineage
stops there. Invalid input lines go to a quarantine table (``source, seq,
line``) instead of failing the job. With ``text=True`` the input paths name text
files, or folders of them, instead of line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.operators import aggregates, joins, records
from lineflow.plans.sql_rules import sql_persons
from lineflow.sources import sinks
from lineflow.sources.tables import read_table
from lineflow.sources.text import load_text_lines
from lineflow.workspace import run_folder, shared_folder

# Session setting naming the fixed output folder of the fixed-path word count.
FIXED_OUTPUT_SETTING = "spark.lineflow.wordcount.output"


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_input(spark: SparkSession, path: str, text: bool, source: str) -> DataFrame:
    """A job's input lines: the Parquet line table at ``path``, or the text files in it, loaded into one."""
    if text:
        return load_text_lines(spark, path, run_folder(spark, f"load-{source}") + "/lines", source)
    return spark.read.parquet(path)


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Turn ``"word cnt"`` lines back into ``word, cnt``; the word may hold spaces."""
    last = F.substring_index(F.col("line"), " ", -1)
    word = F.expr("substring(line, 1, length(line) - length(substring_index(line, ' ', -1)) - 1)")
    return lines.select(word.alias("word"), last.cast("bigint").alias("cnt"))


# --- prefix word count -----------------------------------------------------


def prefix_word_count_job(
    spark: SparkSession, input_path: str, output_path: str | None, prefix: str = "N", text: bool = False
) -> DataFrame | None:
    """Count name lines starting with ``prefix`` and write ``word cnt`` lines.

    Runs nothing without an output path. Fails before writing anything when
    the output folder exists; writes any number of part files in parallel.
    Returns the written counts, read back from the output.
    """
    if not output_path:
        return None
    counts = aggregates.prefix_word_count(read_input(spark, input_path, text, "word_lines"), prefix)
    sinks.delimited_sink(counts, output_path)
    return parse_count_lines(sinks.read_lines(spark, output_path))


def fixed_output_folder(spark: SparkSession) -> str:
    """The configured output folder of the fixed-path word count.

    Without ``spark.lineflow.wordcount.output`` it is a fixed place under the
    configured ``spark.checkpoint.dir`` (the same for every session that
    names that folder), and only failing that under this session's own
    checkpoint directory.
    """
    configured = spark.conf.get(FIXED_OUTPUT_SETTING, None)
    if configured:
        return configured
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_folder(spark)
    return "/".join([base.rstrip("/"), "lineflow-fixed", "word_counts"])


def prefix_word_count_fixed_path_job(spark: SparkSession, input_path: str, prefix: str = "N", text: bool = False) -> DataFrame:
    """Word count written as one part file to the configured folder, replacing it."""
    output = fixed_output_folder(spark)
    counts = aggregates.prefix_word_count(read_input(spark, input_path, text, "word_lines"), prefix)
    sinks.delimited_sink_single(counts, output)
    return parse_count_lines(sinks.read_lines(spark, output))


def prefix_word_count_optional_sink_job(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    prefix: str = "N",
    work: str | None = None,
    text: bool = False,
) -> DataFrame:
    """Return the counts; with an output path, also write them there as one file."""
    counts = aggregates.prefix_word_count(read_input(spark, input_path, text, "word_lines"), prefix)
    if not output_path:
        return counts
    stored = _materialize(counts, (work or run_folder(spark, "word-count")) + "/counts")
    sinks.delimited_sink_single(stored, output_path)
    return stored


# --- joins -------------------------------------------------------------------


def quarantine_id_value_lines(person_lines: DataFrame, location_lines: DataFrame, path: str) -> None:
    """Write every invalid person and location line as ``source, seq, line``."""
    bad = records.invalid_lines(person_lines, "id_value", "person_lines").unionByName(
        records.invalid_lines(location_lines, "id_value", "location_lines")
    )
    bad.write.mode("overwrite").parquet(path)


def join_job(
    spark: SparkSession,
    person_path: str,
    location_path: str,
    output_path: str,
    how: str = "inner",
    hint: str | None = None,
    quarantine_path: str | None = None,
    work: str | None = None,
    text: bool = False,
) -> DataFrame:
    """Parse both line tables, join on id, write ``id name location`` as one file.

    Invalid lines are set aside in ``quarantine_path`` (default: the run
    folder). The joined rows are returned from the stored result table.
    """
    work = work or run_folder(spark, f"join-{how}")
    person_lines = read_input(spark, person_path, text, "person_lines")
    location_lines = read_input(spark, location_path, text, "location_lines")
    quarantine_id_value_lines(person_lines, location_lines, quarantine_path or work + "/quarantine")
    person = records.valid_id_values(person_lines, "name")
    location = records.valid_id_values(location_lines, "location")
    joined = _materialize(joins.equi_join(person, location, how, hint=hint), work + "/joined")
    sinks.delimited_sink_single(joined, output_path)
    return joined


# --- (session, data folder) forms ------------------------------------------


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def prefix_word_count_over(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of word_lines into a new folder, read back as ``word, cnt``."""
    return prefix_word_count_job(spark, _path(folder, "word_lines"), run_folder(spark, "word-count") + "/out")


def prefix_word_count_fixed_over(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of word_lines into the configured fixed folder."""
    return prefix_word_count_fixed_path_job(spark, _path(folder, "word_lines"))


def prefix_word_count_optional_over(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of word_lines, returned and also written as one file."""
    work = run_folder(spark, "word-count")
    return prefix_word_count_optional_sink_job(spark, _path(folder, "word_lines"), work + "/out", work=work)


def _join_over(spark: SparkSession, folder: str, how: str, hint: str | None = None) -> DataFrame:
    work = run_folder(spark, f"join-{how}")
    return join_job(
        spark, _path(folder, "person_lines"), _path(folder, "location_lines"), work + "/out", how, hint, work=work
    )


def inner_join_over(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join job over person_lines and location_lines."""
    return _join_over(spark, folder, "inner")


def left_join_over(spark: SparkSession, folder: str) -> DataFrame:
    """Left outer join job over person_lines and location_lines."""
    return _join_over(spark, folder, "left")


def right_join_over(spark: SparkSession, folder: str) -> DataFrame:
    """Right outer join job over person_lines and location_lines."""
    return _join_over(spark, folder, "right")


def full_join_over(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join job over person_lines and location_lines."""
    return _join_over(spark, folder, "full")


def hinted_join_over(spark: SparkSession, folder: str, hint: str = "shuffle_hash") -> DataFrame:
    """Inner join job under a strategy hint."""
    return _join_over(spark, folder, "inner", hint)


def _valid_persons(spark: SparkSession, folder: str) -> DataFrame:
    return records.valid_id_values(read_table(spark, folder, "person_lines"), "name")


def delimited_sink_over(spark: SparkSession, folder: str) -> DataFrame:
    """Valid persons written as ``id name`` lines in parallel, read back."""
    out = run_folder(spark, "delimited") + "/out"
    sinks.delimited_sink(_valid_persons(spark, folder), out)
    return sinks.read_lines(spark, out)


def delimited_sink_single_over(spark: SparkSession, folder: str) -> DataFrame:
    """Valid persons written as ``id name`` lines in one file, read back."""
    out = run_folder(spark, "delimited-single") + "/out"
    sinks.delimited_sink_single(_valid_persons(spark, folder), out)
    return sinks.read_lines(spark, out)


PREFIX_WORD_COUNT_SQL = (
    "SELECT line AS word, count(*)::BIGINT AS cnt FROM word_lines "
    "WHERE line IS NOT NULL AND starts_with(line, 'N') GROUP BY line"
)

DELIMITED_PERSONS_SQL = f"SELECT CAST(id AS VARCHAR) || ' ' || name AS line FROM {sql_persons()}"
