"""Column names and the numeric constants the remaining-life method depends on."""

from __future__ import annotations

# Operating settings and the 21 sensor channels of a reading, in file order.
SETTINGS = ["setting1", "setting2", "setting3"]
SENSORS = [f"s{i}" for i in range(1, 22)]
READINGS = SETTINGS + SENSORS

# The eight sensors that carry the wear signal; the health indices use them.
KEY_SENSORS = ["s2", "s3", "s4", "s7", "s8", "s11", "s12", "s15"]

# Keys of a trajectory in the live feed and in the run-history tables.
FEED_KEYS = ["fleet", "unit"]
HISTORY_KEYS = ["split", "folder", "dataset", "unit"]
HISTORY_ROW_KEY = ["split", "folder", "dataset", "line_no"]

# Remaining life at or below this many cycles raises a failure alert.
ALERT_CYCLES = 30

# Training labels are capped at this many cycles.
LABEL_CAP = 200

# Prediction band: z times a fixed residual deviation, in cycles.
BAND_SIGMA = 12.0
BAND_Z = 1.96

# Decay per reading of the exponential means: sensors and serving health.
SENSOR_EWM_DECAY = 0.7
HEALTH_EWM_DECAY = 0.8

# Per-fleet rule used when no learned blend weight exists: the fleet model
# gets FALLBACK_NEAR_WEIGHT when it predicts at most FALLBACK_NEAR_CYCLES.
FALLBACK_NEAR_CYCLES = 40.0
FALLBACK_NEAR_WEIGHT = 0.8
FALLBACK_FAR_WEIGHT = 0.4

# Seed of the engine-grouped validation splits.
SPLIT_SEED = 42

# Boosting presets per model scope: step size, depth, row sample,
# column sample, minimum child weight, L2, L1, rounds. None means default.
BOOST_PRESETS = {
    "FD001": dict(step_size=0.04, max_depth=6, row_sample=0.85, col_sample=0.85,
                  min_child_weight=None, l2=None, l1=None, rounds=450),
    "FD002": dict(step_size=0.04, max_depth=6, row_sample=0.85, col_sample=0.85,
                  min_child_weight=None, l2=None, l1=None, rounds=450),
    "FD003": dict(step_size=0.015, max_depth=10, row_sample=0.95, col_sample=0.95,
                  min_child_weight=2.0, l2=2.0, l1=1.0, rounds=1000),
    "FD004": dict(step_size=0.012, max_depth=10, row_sample=0.97, col_sample=0.97,
                  min_child_weight=2.5, l2=2.5, l1=1.0, rounds=1200),
    "global": dict(step_size=0.025, max_depth=8, row_sample=0.9, col_sample=0.9,
                   min_child_weight=None, l2=None, l1=None, rounds=800),
}
EARLY_STOPPING_PATIENCE = 50
