"""Parse run-history text files stored one physical line per row.

The input table has ``file_name``, ``line_no`` and ``line``. Files are
``<folder>/train_FDxxx.txt`` (runs to failure), ``<folder>/test_FDxxx.txt``
(runs cut short) and ``<folder>/RUL_FDxxx.txt`` (remaining life at the end of
each cut-short run). Parsing is a narrow projection over the scan: no type
inference, a declared output schema, and malformed lines routed to a rejects
table instead of failing the job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.config import READINGS
from wearcast.session import cut_lineage

# Whole-token patterns (Java regex): an integer, and a decimal number with an
# optional exponent.
INT_TOKEN = r"^[+-]?[0-9]+\z"
DEC_TOKEN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_TOKEN = r"^(?i)nan\z"
# A whole valid line: two integers, then 24 decimals or nan, separated by spaces or tabs.
# Possessive repeats: no part of a line can be read in two ways, so nothing is kept to go back to.
VALID_LINE = (r"^[+-]?[0-9]++[ \t]++[+-]?[0-9]++"
              r"(?:[ \t]++(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:nan))){24}+\z")
# What is blank once a trailing carriage return, spaces and tabs are gone.
BLANK_LINE = r"^[ \t]*+\r?\z"
RUN_FILE = r"^(train|test)_(FD[0-9]+)\.txt\z"
TRUTH_FILE = r"^RUL_(FD[0-9]+)\.txt\z"

REJECT_COLUMNS = ["file_name", "line_no", "reason", "line"]


class Parsed(NamedTuple):
    """Rows that parsed and the lines that did not, with a reason."""

    rows: DataFrame
    rejects: DataFrame


def _file_parts(df: DataFrame) -> DataFrame:
    return (df
            .withColumn("_base", F.regexp_extract("file_name", r"([^/]*)$", 1))
            .withColumn("folder", F.regexp_extract("file_name", r"^(.*)/[^/]*$", 1)))


def _clean(line: str) -> F.Column:
    """Drop one trailing carriage return, then outer spaces and tabs."""
    no_cr = F.regexp_replace(F.col(line), r"\r\z", "")
    return F.regexp_replace(no_cr, r"^[ \t]+|[ \t]+$", "")


def parse_run_lines(source_lines: DataFrame, stored: bool = False) -> Parsed:
    """Typed readings from train and test files.

    A line is valid with exactly 26 whitespace-separated tokens: two integers
    (unit, cycle) and 24 decimals or ``nan`` (any case, read as NULL). Blank
    lines vanish; every other invalid line is a reject. With ``stored`` the
    lines are parsed once into a Parquet table, which both results read.
    """
    df = _file_parts(source_lines).where(F.col("_base").rlike(RUN_FILE))
    df = (df.withColumn("split", F.regexp_extract("_base", RUN_FILE, 1))
            .withColumn("dataset", F.regexp_extract("_base", RUN_FILE, 2))
            .where(~F.col("line").rlike(BLANK_LINE))
            .withColumn("_text", _clean("line"))
            .withColumn("_tok", F.split("_text", r"[ \t]+")))
    n = F.size("_tok")
    ints_ok = F.get("_tok", 0).rlike(INT_TOKEN) & F.get("_tok", 1).rlike(INT_TOKEN)
    # One compiled pattern accepts the common case; the reasons are only worked out for rejects.
    df = df.withColumn(
        "_reason",
        F.when(F.col("_text").rlike(VALID_LINE),
               F.when(F.expr("try_cast(_tok[0] AS BIGINT)").isNull()
                      | F.expr("try_cast(_tok[1] AS BIGINT)").isNull(),
                      F.lit("unit or cycle out of range")))
         .when(n != 26, F.concat(F.lit("expected 26 tokens, found "), n.cast("string")))
         .when(~ints_ok, F.lit("unit or cycle is not an integer"))
         .otherwise(F.lit("setting or sensor is not a number")))
    # One small function for all values: the code for 24 separate ones is too long for the JVM to compile.
    df = df.withColumn("_values", F.transform("_tok", lambda t: F.when(F.lower(t) != "nan", t.try_cast("double"))))
    values = [F.get("_values", i + 2).alias(name) for i, name in enumerate(READINGS)]
    typed = df.select(
        "split", "folder", "dataset", F.col("line_no").cast("bigint").alias("line_no"),
        F.get("_tok", 0).try_cast("bigint").alias("unit"),
        F.get("_tok", 1).try_cast("bigint").alias("cycle"),
        *values, *_reject_columns())
    return _parsed(typed, stored)


def _reject_columns() -> list[F.Column]:
    """The reason why a line is a reject, and its text then."""
    return ["file_name", F.col("_reason").alias("reason"), F.when(F.col("_reason").isNotNull(), F.col("line")).alias("line")]


def _parsed(typed: DataFrame, stored: bool) -> Parsed:
    if stored:
        typed = cut_lineage(typed, "parsed_lines")
    return Parsed(typed.where("reason IS NULL").drop("file_name", "reason", "line"),
                  typed.where("reason IS NOT NULL").select(*REJECT_COLUMNS))


def parse_truth_lines(source_lines: DataFrame, stored: bool = False) -> Parsed:
    """Remaining life per cut-short unit, keyed by position in its truth file.

    ``ordinal`` is the 1-based position of a kept line among the file's kept
    lines in line order. The window runs per file; a truth file has one line
    per test unit of that file. ``stored`` is as for run lines.
    """
    df = _file_parts(source_lines).where(F.col("_base").rlike(TRUTH_FILE))
    df = (df.withColumn("dataset", F.regexp_extract("_base", TRUTH_FILE, 1))
            .withColumn("_text", _clean("line"))
            .where(F.length("_text") > 0)
            .withColumn("_val", F.expr("try_cast(_text AS BIGINT)"))
            .withColumn("_reason",
                        F.when(~F.col("_text").rlike(INT_TOKEN), F.lit("not one integer"))
                         .when(F.col("_val").isNull(), F.lit("integer out of range"))))
    parsed = _parsed(df.select("folder", "dataset", "line_no", F.col("_val").alias("rul_at_end"), *_reject_columns()), stored)
    w = Window.partitionBy("folder", "dataset").orderBy("line_no")
    rows = parsed.rows.select("folder", "dataset", F.row_number().over(w).cast("bigint").alias("ordinal"), "rul_at_end")
    return Parsed(rows, parsed.rejects)
