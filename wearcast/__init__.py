"""wearcast: remaining-useful-life analytics for engine fleets on Apache Spark.

The package turns raw run-history text and live sensor feeds into labelled
trajectories, trailing-window features, health indices, per-fleet and global
MLlib models, blended predictions, accuracy and alert metrics, and fleet
reports. Every operator is a ``DataFrame -> DataFrame`` function; the jobs in
``wearcast.jobs`` wire them to tables on disk.
"""

__version__ = "0.1.0"
