"""Reference SQL (DuckDB dialect) stating what jobs return.

Each statement runs over the input tables registered as views under their
own names (``source_lines``, ``telemetry_feed``, ``score_requests``,
``model_deployments``). Tests compare the Spark jobs with these statements;
they are specifications, not the way the jobs compute.
"""

from __future__ import annotations

from wearcast.config import KEY_SENSORS, READINGS, SENSORS

# Current readings: NaN as NULL, the last-received message per engine cycle.
CURRENT_READINGS = (
    "current AS (SELECT reading_id, fleet, unit, cycle, recorded_at, received_at, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in READINGS)
    + " FROM (SELECT *, row_number() OVER (PARTITION BY fleet, unit, cycle "
    "ORDER BY received_at DESC, reading_id DESC) AS rn FROM telemetry_feed) WHERE rn = 1)")

_TRAJ = "PARTITION BY fleet, unit ORDER BY cycle"


def _per_sensor(template: str, kinds: list[tuple[str, int | None]]) -> str:
    cols = []
    for kind, w in kinds:
        for s in SENSORS:
            cols.append(template.format(s=s, w=w, p=(w or 1) - 1, kind=kind) + f" AS {s}_{kind}")
    return ", ".join(cols)


def _feed_query(select: str) -> str:
    return f"WITH {CURRENT_READINGS} SELECT fleet, unit, cycle, {select} FROM current"


ROLLING_MEAN = _feed_query(_per_sensor(
    f"avg({{s}}) OVER ({_TRAJ} ROWS BETWEEN {{p}} PRECEDING AND CURRENT ROW)", [("rm_5", 5), ("rm_10", 10)]))
ROLLING_STD = _feed_query(_per_sensor(
    f"coalesce(stddev_samp({{s}}) OVER ({_TRAJ} ROWS BETWEEN {{p}} PRECEDING AND CURRENT ROW), 0)",
    [("rs_5", 5), ("rs_10", 10)]))
ROLLING_RANGE = _feed_query(_per_sensor(
    f"coalesce(max({{s}}) OVER ({_TRAJ} ROWS BETWEEN {{p}} PRECEDING AND CURRENT ROW) - "
    f"min({{s}}) OVER ({_TRAJ} ROWS BETWEEN {{p}} PRECEDING AND CURRENT ROW), 0)",
    [("r_range_5", 5), ("r_range_10", 10)]))
FIRST_DIFFERENCE = _feed_query(_per_sensor(
    f"coalesce({{s}} - lag({{s}}) OVER ({_TRAJ}), 0)", [("d1", None)]))
DRIFT_RAW = _feed_query(", ".join(
    f"{s} - first_value({s}) OVER ({_TRAJ}) AS {s}_cum_drift" for s in SENSORS))
DRIFT_PER_CYCLE = _feed_query(", ".join(
    f"({s} - first_value({s}) OVER ({_TRAJ})) / (cycle + 1) AS {s}_cum_drift" for s in SENSORS))
ROLLING_MEDIAN = _feed_query(_per_sensor(
    f"quantile_cont({{s}}, 0.5) OVER ({_TRAJ} ROWS BETWEEN {{p}} PRECEDING AND CURRENT ROW)",
    [("med_20", 20), ("med_40", 40)]))
MEAN_TREND = (
    f"WITH {CURRENT_READINGS}, m AS (SELECT fleet, unit, cycle, "
    + ", ".join(f"CASE WHEN count({s}) OVER ({_TRAJ} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) >= 5 "
                f"THEN avg({s}) OVER ({_TRAJ} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS m_{s}"
                for s in SENSORS)
    + " FROM current) SELECT fleet, unit, cycle, "
    + ", ".join(f"m_{s} - lag(m_{s}) OVER ({_TRAJ}) AS {s}_trend50" for s in SENSORS)
    + " FROM m")
CYCLE_NORM_OBSERVED = _feed_query(
    "cycle / greatest(max(cycle) OVER (PARTITION BY fleet, unit), 1) AS cycle_norm, "
    "pow(cycle / greatest(max(cycle) OVER (PARTITION BY fleet, unit), 1), 2) AS cycle_norm2, "
    "pow(cycle / greatest(max(cycle) OVER (PARTITION BY fleet, unit), 1), 3) AS cycle_norm3")

_HEALTH = ("(" + " + ".join(f"coalesce({s}, 0)" for s in KEY_SENSORS) + ") / nullif("
           + " + ".join(f"CAST({s} IS NOT NULL AS INTEGER)" for s in KEY_SENSORS) + ", 0)")
HEALTH_MEAN = _feed_query(f"{_HEALTH} AS health_index")
HEALTH_MEAN_SMOOTH = (
    f"WITH {CURRENT_READINGS}, h AS (SELECT fleet, unit, cycle, {_HEALTH} AS health_index FROM current) "
    f"SELECT fleet, unit, cycle, health_index, CASE WHEN count(health_index) OVER ({_TRAJ} ROWS BETWEEN 29 "
    f"PRECEDING AND CURRENT ROW) >= 3 THEN avg(health_index) OVER ({_TRAJ} ROWS BETWEEN 29 PRECEDING "
    "AND CURRENT ROW) END AS health_smooth FROM h")
LATEST_SNAPSHOT = (
    f"WITH {CURRENT_READINGS} SELECT fleet, unit, cycle, recorded_at, {', '.join(READINGS)} FROM "
    "(SELECT *, row_number() OVER (PARTITION BY fleet, unit ORDER BY cycle DESC) AS r FROM current) WHERE r = 1")
UNIT_DRILLDOWN = (
    f"WITH {CURRENT_READINGS}, req AS (SELECT unit, count(*) AS n_requests FROM score_requests GROUP BY unit) "
    f"SELECT c.fleet, c.unit, c.cycle, c.recorded_at, {', '.join('c.' + r for r in READINGS)}, "
    f"{_HEALTH.replace('coalesce(', 'coalesce(c.').replace('CAST(', 'CAST(c.')} AS health_index, "
    "CAST(req.n_requests AS BIGINT) AS n_requests FROM current c JOIN req ON c.unit = req.unit")

# Parsed run-history lines: one row per valid train/test line.
_RUN_FILE = r"^(train|test)_(FD[0-9]+)\.txt$"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
PARSED_LINES = (
    "runs AS (SELECT split, folder, dataset, line_no, t FROM (SELECT *, string_split_regex(text, '[ \\t]+') AS t "
    "FROM (SELECT line_no, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder, "
    f"regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '{_RUN_FILE}', 1) AS split, "
    f"regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '{_RUN_FILE}', 2) AS dataset, "
    "regexp_replace(regexp_replace(line, '\\r$', ''), '^[ \\t]+|[ \\t]+$', '', 'g') AS text "
    f"FROM source_lines WHERE regexp_matches(regexp_extract(file_name, '([^/]*)$', 1), '{_RUN_FILE}')) "
    "WHERE length(text) > 0) WHERE len(t) = 26 AND regexp_full_match(t[1], '[+-]?[0-9]+') "
    "AND regexp_full_match(t[2], '[+-]?[0-9]+') "
    f"AND list_bool_and(list_transform(t[3:26], lambda x: regexp_full_match(x, '{_NUM}') OR lower(x) = 'nan'))), "
    "parsed AS (SELECT split, folder, dataset, CAST(line_no AS BIGINT) AS line_no, "
    "CAST(t[1] AS BIGINT) AS unit, CAST(t[2] AS BIGINT) AS cycle, "
    + ", ".join(f"CASE WHEN lower(t[{i + 3}]) = 'nan' THEN NULL ELSE CAST(t[{i + 3}] AS DOUBLE) END AS {c}"
                for i, c in enumerate(READINGS))
    + " FROM runs)")
_TRUTH_FILE = r"^RUL_(FD[0-9]+)\.txt$"
TRUTH_LINES = (
    "truth AS (SELECT folder, dataset, CAST(row_number() OVER (PARTITION BY folder, dataset ORDER BY line_no) "
    "AS BIGINT) AS ordinal, CAST(text AS BIGINT) AS rul_at_end FROM (SELECT line_no, "
    "regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder, "
    f"regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '{_TRUTH_FILE}', 1) AS dataset, "
    "regexp_replace(regexp_replace(line, '\\r$', ''), '^[ \\t]+|[ \\t]+$', '', 'g') AS text FROM source_lines "
    f"WHERE regexp_matches(regexp_extract(file_name, '([^/]*)$', 1), '{_TRUTH_FILE}')) "
    "WHERE length(text) > 0 AND regexp_full_match(text, '[+-]?[0-9]+'))")
LABELLED = (
    f"{PARSED_LINES}, {TRUTH_LINES}, "
    "tr AS (SELECT p.*, CAST(NULL AS BIGINT) AS failure_cycle, "
    "max(cycle) OVER (PARTITION BY split, folder, dataset, unit) - cycle AS RUL FROM parsed p "
    "WHERE split = 'train'), "
    "units AS (SELECT folder, dataset, unit, max(cycle) AS last, row_number() OVER (PARTITION BY folder, dataset "
    "ORDER BY unit) AS ordinal FROM parsed WHERE split = 'test' GROUP BY folder, dataset, unit), "
    "fail AS (SELECT u.folder, u.dataset, u.unit, u.last + t.rul_at_end AS failure_cycle FROM units u "
    "JOIN truth t ON u.folder = t.folder AND u.dataset = t.dataset AND u.ordinal = t.ordinal), "
    "te AS (SELECT p.*, f.failure_cycle, f.failure_cycle - p.cycle AS RUL FROM parsed p JOIN fail f "
    "ON p.folder = f.folder AND p.dataset = f.dataset AND p.unit = f.unit WHERE p.split = 'test'), "
    "labelled AS (SELECT * FROM tr UNION ALL SELECT * FROM te)")

READ_TELEMETRY = f"WITH {PARSED_LINES} SELECT * FROM parsed"
READ_TRUTH = f"WITH {TRUTH_LINES} SELECT * FROM truth"
PREPARE_FLEETS = f"WITH {LABELLED} SELECT * FROM labelled"
LABEL_RUN_TO_FAILURE = f"WITH {LABELLED} SELECT folder, dataset, line_no, unit, cycle, RUL FROM labelled " \
                       "WHERE split = 'train'"
LABEL_CENSORED = f"WITH {LABELLED} SELECT folder, dataset, line_no, unit, cycle, failure_cycle, RUL " \
                 "FROM labelled WHERE split = 'test'"
LAST_CYCLE = (f"WITH {PARSED_LINES} SELECT split, folder, dataset, unit, max(cycle) AS last_cycle, "
              "min(cycle) AS first_cycle, count(*) AS n_rows FROM parsed GROUP BY ALL")
CYCLE_NORM = (f"WITH {LABELLED} SELECT split, folder, dataset, line_no, unit, cycle, "
              "cycle / (cycle + RUL) AS cycle_norm, pow(cycle / (cycle + RUL), 2) AS cycle_norm2, "
              "pow(cycle / (cycle + RUL), 3) AS cycle_norm3 FROM labelled")
CLIP_TARGET = (f"WITH {LABELLED} SELECT folder, dataset, line_no, RUL, least(RUL, 200) AS RUL_clip "
               "FROM labelled WHERE split = 'train'")
DISTINCT_FLEETS = (f"WITH {LABELLED} SELECT dataset, CAST(row_number() OVER (ORDER BY dataset) AS INTEGER) "
                   "AS position FROM (SELECT DISTINCT dataset FROM labelled WHERE split = 'train')")
FLEET_SLICE = f"WITH {LABELLED} SELECT * FROM labelled WHERE split = 'train' AND dataset = 'FD003'"
AUDIT_TRUTH_COUNTS = (
    f"WITH {PARSED_LINES}, {TRUTH_LINES}, files AS (SELECT DISTINCT regexp_extract(file_name, '^(.*)/[^/]*$', 1) "
    "AS folder, regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '^(test|RUL)_(FD[0-9]+)\\.txt$', 2) "
    "AS dataset FROM source_lines WHERE regexp_matches(regexp_extract(file_name, '([^/]*)$', 1), "
    "'^(test|RUL)_(FD[0-9]+)\\.txt$')), nu AS (SELECT folder, dataset, count(DISTINCT unit) AS n FROM parsed "
    "WHERE split = 'test' GROUP BY ALL), nt AS (SELECT folder, dataset, count(*) AS n FROM truth GROUP BY ALL) "
    "SELECT f.folder, f.dataset, CAST(coalesce(nu.n, 0) AS BIGINT) AS n_units, CAST(coalesce(nt.n, 0) AS BIGINT) "
    "AS n_truth, CASE WHEN coalesce(nt.n, 0) = coalesce(nu.n, 0) THEN 'ok' WHEN coalesce(nt.n, 0) > "
    "coalesce(nu.n, 0) THEN 'surplus' ELSE 'short' END AS status FROM files f "
    "LEFT JOIN nu ON f.folder = nu.folder AND f.dataset = nu.dataset "
    "LEFT JOIN nt ON f.folder = nt.folder AND f.dataset = nt.dataset")

MODEL_REGISTRY = (
    "SELECT scope, deploy_id, model_type, feature_profile, CAST(len(features) AS INTEGER) AS n_features, "
    "artifact_uri, val_mae FROM (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY deployed_at DESC, "
    "deploy_id DESC) AS r FROM model_deployments WHERE deployed_at <= TIMESTAMP '2026-07-01 00:00:00' AND "
    "(retired_at IS NULL OR retired_at > TIMESTAMP '2026-07-01 00:00:00')) WHERE r = 1")
ROUTE_MODEL = (
    "WITH r AS (SELECT request_id, requested_at, upper(regexp_replace(fleet, '^[ \\t]+|[ \\t]+$', '', 'g')) "
    "AS fleet_key FROM score_requests), c AS (SELECT r.request_id, d.scope, d.deploy_id, "
    "CASE WHEN d.scope = r.fleet_key THEN 0 ELSE 1 END AS pref, d.deployed_at FROM r JOIN model_deployments d "
    "ON (d.scope = r.fleet_key OR d.scope = 'global') AND d.deployed_at <= r.requested_at AND "
    "(d.retired_at IS NULL OR d.retired_at > r.requested_at)), b AS (SELECT * FROM (SELECT *, row_number() "
    "OVER (PARTITION BY request_id ORDER BY pref, deployed_at DESC, deploy_id DESC) AS k FROM c) WHERE k = 1) "
    "SELECT r.request_id, r.fleet_key, b.scope, b.deploy_id FROM r LEFT JOIN b ON r.request_id = b.request_id")

# Valid blend-weight documents: JSON objects whose values are all objects.
BLEND_DOCUMENTS = (
    "docs_f AS (SELECT file_id, written_at, body FROM blend_weight_files WHERE json_valid(body) "
    "AND json_type(body) = 'OBJECT'), docs_v AS (SELECT f.file_id, f.written_at, e.key AS fleet, e.value AS val, "
    "e.type AS t FROM docs_f f, json_each(f.body) e), docs AS (SELECT file_id, written_at, fleet, "
    "TRY_CAST(json_extract_string(val, '$.w') AS DOUBLE) AS w, "
    "TRY_CAST(json_extract_string(val, '$.mae_hold') AS DOUBLE) AS mae_hold FROM docs_v WHERE file_id NOT IN "
    "(SELECT file_id FROM docs_v WHERE t <> 'OBJECT'))")
BLEND_WEIGHTS_IO = f"WITH {BLEND_DOCUMENTS} SELECT * FROM docs"
# Weights of the latest valid document that a dataset name matches exactly.
FLEET_WEIGHTS = (
    f"{BLEND_DOCUMENTS}, latest AS (SELECT file_id FROM docs ORDER BY written_at DESC, file_id DESC LIMIT 1), "
    "fw AS (SELECT fleet AS dataset, w FROM docs WHERE file_id = (SELECT file_id FROM latest) AND w IS NOT NULL)")

INGEST_FEED = f"WITH {CURRENT_READINGS} SELECT * FROM current"
_CLEAN_HEALTH = ("(" + " + ".join(f"coalesce(CASE WHEN isnan({s}) THEN NULL ELSE {s} END, 0)" for s in KEY_SENSORS)
                 + ") / nullif(" + " + ".join(f"CAST(NOT coalesce(isnan({s}), true) AS INTEGER)" for s in KEY_SENSORS)
                 + ", 0)")
STREAM_HOURLY_HEALTH = (
    "WITH m AS (SELECT DISTINCT ON (reading_id) * FROM telemetry_feed), h AS (SELECT fleet, "
    "date_trunc('hour', recorded_at) AS window_start, received_at > recorded_at + INTERVAL 6 HOUR AS late, "
    f"{_CLEAN_HEALTH} AS hi FROM m) SELECT fleet, window_start, count(*) FILTER (WHERE NOT late) AS n_on_time, "
    "count(*) FILTER (WHERE late) AS n_late, avg(hi) FILTER (WHERE NOT late) AS mean_health FROM h "
    "GROUP BY fleet, window_start")

ORACLES: dict[str, str] = {
    "blend_weights_io": BLEND_WEIGHTS_IO,
    "read_telemetry": READ_TELEMETRY,
    "read_truth": READ_TRUTH,
    "prepare_fleets": PREPARE_FLEETS,
    "label_run_to_failure": LABEL_RUN_TO_FAILURE,
    "label_censored": LABEL_CENSORED,
    "last_cycle": LAST_CYCLE,
    "audit_truth_counts": AUDIT_TRUTH_COUNTS,
    "cycle_norm": CYCLE_NORM,
    "clip_target": CLIP_TARGET,
    "distinct_fleets": DISTINCT_FLEETS,
    "fleet_slice": FLEET_SLICE,
    "stage_table_roundtrip": PREPARE_FLEETS,
    "rolling_mean": ROLLING_MEAN,
    "rolling_std": ROLLING_STD,
    "rolling_range": ROLLING_RANGE,
    "first_difference": FIRST_DIFFERENCE,
    "drift_raw": DRIFT_RAW,
    "drift_per_cycle": DRIFT_PER_CYCLE,
    "rolling_median": ROLLING_MEDIAN,
    "mean_trend": MEAN_TREND,
    "cycle_norm_observed": CYCLE_NORM_OBSERVED,
    "health_mean": HEALTH_MEAN,
    "health_mean_smooth": HEALTH_MEAN_SMOOTH,
    "latest_snapshot": LATEST_SNAPSHOT,
    "unit_drilldown": UNIT_DRILLDOWN,
    "model_registry": MODEL_REGISTRY,
    "route_model": ROUTE_MODEL,
}
