"""Quality rules on words and lines, with DataFrame and SQL functions only.

Lines that many different documents of a host have (menus, notices) are
removed, and documents that lose most of their text are rejected. Base rules
look at each text alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.session import cut_lineage, read_table

#: What separates words, as a class for patterns: space and the control characters 9 to 13.
BLANK = r"\\x20\\x09-\\x0D"
#: Words in a window of which repeats are counted.
WINDOW = 8

#: The lines of a text that have a word, and how a line is compared across documents: in lower
#: case, with single blanks and 0 for any number.
LINES = f"filter(split(coalesce(text, ''), '\\n'), l -> l RLIKE '[^{BLANK}]')"
SAME_LINE = f"xxhash64(regexp_replace(regexp_replace(lower(trim(l)), '[{BLANK}]+', ' '), '[0-9]+', '0'))"

WORDS = f"array_remove(split(coalesce(text, ''), '[{BLANK}]+'), '')"
WINDOWS = f"IF(size(words) < {WINDOW}, array(), transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW}))))"
#: Windows in the order of their hashes, with their places; only for texts in which one is repeated.
ORDERED = "IF(size(array_distinct(windows)) = size(windows), NULL, array_sort(transform(windows, (h, i) -> struct(h, i))))"
#: Places of the windows that have an equal neighbour in that order.
REPEATED = """array_sort(filter(zip_with(
    zip_with(ordered, concat(array(NULL), slice(ordered, 1, size(ordered) - 1)), (x, y) -> struct(x.h, x.i, x.h <=> y.h AS same)),
    concat(slice(ordered, 2, size(ordered) - 1), array(NULL)), (x, y) -> IF(x.same OR x.h <=> y.h, x.i, NULL)), i -> i IS NOT NULL))"""
#: Words in those windows; each window adds what the one before it does not cover.
COVERED = f"""coalesce(aggregate(repeated, struct(0L AS n, 0 AS end),
    (a, i) -> struct(a.n + i + {WINDOW} - greatest(a.end, i) AS n, i + {WINDOW} AS end), a -> a.n), 0L)"""


def frequent_lines(docs: DataFrame, least: int) -> DataFrame:
    """The lines that ``least`` or more different texts of a host have, in each of these texts.

    Columns: host, own_text, place (in the text, from 0) and chars. Copies of
    one text count once.
    """
    lines = cut_lineage(docs.selectExpr("source AS host", "text_hash AS own_text", f"""inline(transform(
        filter(transform(split(coalesce(text, ''), '\n'), (l, i) -> struct(l, i)), x -> x.l RLIKE '[^{BLANK}]'),
        x -> struct({SAME_LINE.replace('(l)', '(x.l)')} AS line, length(x.l) AS chars, x.i AS place)))"""), "lines")
    often = cut_lineage(lines.groupBy("host", "line").count().where(F.col("count") >= least).drop("count"), "often")
    held = cut_lineage(lines.join(often, ["host", "line"]).distinct(), "repeated_lines")
    texts = held.select("host", "line", "own_text").distinct().groupBy("host", "line").count()
    often = cut_lineage(texts.where(F.col("count") >= least).drop("count"), "often")
    return held.join(often, ["host", "line"]).drop("line")


def apply_rules(docs: DataFrame, least: int = 20, left: float = 0.5, texts: bool = True) -> DataFrame:
    """Measure every document, remove frequent lines and decide which documents stay.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, removed_lines and text (without the
    removed lines). ``base_failed``: fewer than 20 words, or more than 30 % of
    them in repeated windows. A document that passes is kept if at least
    ``left`` of its lines' characters remain. A NULL text has no words and
    fails; documents without a source count as one host.

    Without ``texts`` that column is left out, and only hashes of lines and sums
    over them are shuffled, never a text.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("text").cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    places = [F.collect_set("place").alias("gone")] if texts else []
    removed = cut_lineage(frequent_lines(docs, least).groupBy("host", "own_text").agg(
        F.count("*").cast("int").alias("removed_lines"), F.sum("chars").alias("removed_chars"), *places), "removed")
    measured = (docs.selectExpr("*", f"{WORDS} AS words", f"{LINES} AS lines")
                .selectExpr("*", f"{WINDOWS} AS windows").selectExpr("*", f"{ORDERED} AS ordered").selectExpr("*", f"{REPEATED} AS repeated")
                .selectExpr("doc_id", "source", "text_hash", "CAST(size(words) AS BIGINT) AS n_words",
                            "CAST(length(array_join(words, '')) AS BIGINT) AS word_chars",
                            "CAST(coalesce(length(regexp_replace(text, '[^#*$%&|<>]+', '')), 0) AS BIGINT) AS n_symbols",
                            "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
                            f"{COVERED} AS n_repeat_words", "length(array_join(lines, '')) AS line_chars", *(["text"] if texts else [])))
    cleaned = "IF(gone IS NULL, text, array_join(filter(split(text, '\\n'), (l, i) -> NOT array_contains(gone, i)), '\\n')) AS text"
    return (measured.join(removed, F.expr("source = host AND text_hash = own_text"), "left")
            .withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))
            .withColumn("kept", F.expr(f"NOT base_failed AND coalesce(removed_chars, 0) <= {1 - left} * line_chars"))
            .selectExpr("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                        "coalesce(removed_lines, 0) AS removed_lines", *([cleaned] if texts else [])))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document of ``documents``."""
    return apply_rules(read_table(spark, data_dir, "documents"), texts=False)
