"""Run one job from the command line and write its result as Parquet.

    python -m wearcast list
    python -m wearcast run training_features /data/fleet /out/training_features \\
        --master local[8] --checkpoint-dir /shared/wearcast-work

``data_dir`` holds one Parquet table per input name; the output location
must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from wearcast import jobs
from wearcast.models import jobs as model_jobs
from wearcast.session import build_session
from wearcast.streaming import jobs as stream_jobs

JOB_ALIASES = {"health_mean": "health_mean_job", "op_mode_key": "op_mode_key_job",
               "serving_features": "serving_features_job"}
HELPERS = {"source_lines", "current", "labelled", "labelled_table", "labelled_train", "persisted",
           "fleet_rows", "global_deployment", "saved_weights", "standard_rows", "fleet_models",
           "tuning_rows", "refit_tuned", "register", "read_telemetry_rejects"}


def available() -> dict:
    """Every public ``(spark, data_dir)`` job by name."""
    found = {}
    for module in (jobs, model_jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or name in HELPERS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    for alias, name in JOB_ALIASES.items():
        found[alias] = found.pop(name)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wearcast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--shuffle-partitions", type=int, default=200)
    run.add_argument("--checkpoint-dir", default=None,
                     help="shared folder for checkpoints and stage tables, if the cluster names none")
    args = parser.parse_args(argv)
    found = available()
    if args.command == "list":
        print("\n".join(sorted(found)))
        return
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(args.master, f"wearcast-{args.job}", args.shuffle_partitions, args.checkpoint_dir)
    found[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
