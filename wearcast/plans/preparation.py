"""From raw run-history lines to labelled train and test tables.

Steps: parse train/test lines and truth lines (rejects kept apart), label
run-to-failure trajectories from their last cycle, label cut-short ones from
the truth file (the i-th smallest unit of a file takes truth line i), audit
unit and truth counts per file, and union both splits by column name.
Repeated lines stay as rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators import labels as L
from wearcast.session import cut_lineage
from wearcast.sources.run_history import RUN_FILE, TRUTH_FILE, parse_run_lines, parse_truth_lines
from wearcast.sources.stage_tables import write_stage_table


class Prepared(NamedTuple):
    """Labelled rows and the side outputs of preparation."""

    rows: DataFrame
    rejects: DataFrame
    audit: DataFrame
    unmatched: DataFrame


def file_inventory(source_lines: DataFrame) -> DataFrame:
    """(folder, dataset, kind) of every run-history file present."""
    base = F.regexp_extract("file_name", r"([^/]*)$", 1)
    folder = F.regexp_extract("file_name", r"^(.*)/[^/]*$", 1)
    run = F.regexp_extract(base, RUN_FILE, 2)
    truth = F.regexp_extract(base, TRUTH_FILE, 1)
    kind = F.when(truth != "", "RUL").otherwise(F.regexp_extract(base, RUN_FILE, 1))
    files = source_lines.select("file_name").distinct()
    return (files.select(folder.alias("folder"),
                         F.when(truth != "", truth).otherwise(run).alias("dataset"),
                         kind.alias("kind"))
            .where(F.col("dataset") != ""))


def prepare_fleets(source_lines: DataFrame) -> Prepared:
    """Labelled rows and side outputs; the text is parsed once, into Parquet tables that all of them read."""
    runs = parse_run_lines(source_lines, stored=True)
    truth = parse_truth_lines(source_lines, stored=True)
    train = runs.rows.where(F.col("split") == "train")
    test = runs.rows.where(F.col("split") == "test")
    labelled = L.label_run_to_failure(train).select(*L.LABELLED_COLUMNS).unionByName(
        L.label_censored(test, truth.rows).select(*L.LABELLED_COLUMNS))
    files = file_inventory(source_lines).where(F.col("kind").isin("test", "RUL"))
    audit = L.audit_truth_counts(test, truth.rows, files)
    unmatched = L.units_without_truth(test, truth.rows)
    return Prepared(labelled, runs.rejects.unionByName(truth.rejects), audit, unmatched)


def labelled_rows(source_lines: DataFrame) -> DataFrame:
    return prepare_fleets(source_lines).rows


def write_prepared(prepared: Prepared, path: str) -> tuple[DataFrame, dict[str, str]]:
    """Per-fleet train and test tables, combined tables and side outputs under ``path``.

    Returns the materialised labelled rows and the written locations.

    The labelled rows are materialised once in the checkpoint folder, so the
    four table writes read them instead of re-parsing and re-labelling.
    """
    rows = cut_lineage(prepared.rows)
    writes = {}
    for split in ("train", "test"):
        part = rows.where(F.col("split") == split)
        writes[f"{split}_by_fleet"] = (part, ["dataset"])
        writes[f"{split}_all"] = (part, None)
    writes["rejects"] = (prepared.rejects, None)
    writes["truth_audit"] = (prepared.audit, None)
    writes["unmatched_units"] = (prepared.unmatched, None)
    # The writes are independent jobs; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        done = {name: pool.submit(write_stage_table, df, f"{path}/{name}", parts)
                for name, (df, parts) in writes.items()}
        out = {name: future.result() for name, future in done.items()}
    return rows, out
