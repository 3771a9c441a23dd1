"""Feature stage tables: column order, array widths and the model input selections."""

from __future__ import annotations

from pyspark.sql import functions as F

from wearcast import jobs as J
from wearcast.operators import selectors as SEL
from wearcast.plans import training as TR


def test_training_table_shape(spark, sf0001):
    tf = J.training_features(spark, sf0001)
    assert tf.columns == TR.FEATURE_COLUMNS
    arrays = [c for c, t in tf.dtypes if t.startswith("array")]
    widths = tf.select(*[F.size(c).alias(c) for c in arrays]).distinct().collect()
    assert len(widths) == 1 and set(widths[0].asDict().values()) == {21}
    values = 21 * (len(arrays) - 1) + len(["cycle_norm", "cycle_norm2", "cycle_norm3", "health_index",
                                           "health_smooth", "HI", "HI_smooth", "HI_slope", "op_mode", "op_mode_id"])
    assert values == 367
    assert tf.where((F.col("split") == "train") & F.col("failure_cycle").isNotNull()).count() == 0


def _inputs(df, head):
    n = 0
    for c, t in df.dtypes:
        if c in head:
            continue
        n += df.select(F.max(F.size(c))).first()[0] if t.startswith("array") else 1
    return n


def test_selection_widths(spark, sf0001):
    tf = J.training_features(spark, sf0001)
    head = set(SEL.HEAD)
    assert _inputs(SEL.features_standard(tf), head) == 156 == len(SEL.STANDARD_INPUTS)
    assert _inputs(SEL.features_compact(tf), head) == 127 == len(SEL.COMPACT_INPUTS)
    assert _inputs(SEL.features_wide(tf), head) == 200 == len(SEL.WIDE_INPUTS)
    assert SEL.WIDE_INPUTS[-7:] == ["s1_med_20", "s1_skew_20", "s1_slope_20", "s2_med_20", "s2_skew_20",
                                    "s2_slope_20", "s3_med_20"]


def test_only_asked_columns_are_computed(spark, sf0001):
    table = TR.training_features(J.labelled(spark, sf0001), ["line_no", "rm_5", "cycle_norm"])
    assert table.columns == ["line_no", "rm_5", "cycle_norm"]
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert "s2_rm_5" in plan and "_med_20" not in plan and "op_mode" not in plan
