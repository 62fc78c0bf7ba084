"""plantgrid: sensor time-series preparation for a generating unit, built on Spark.

Raw, irregular sensor exports and coal lab assays become clean, regular series and
then one wide, gated feature table. Every stage is a DataFrame -> DataFrame function
built from Spark's own expressions, so Catalyst plans the whole job and it scales
with the cluster.

Packages:
    functions  column expressions shared by all stages (NaN handling, rounding, buckets)
    sources    table loading, export-line parsing, lab ingestion and sinks
    operators  the stages: bounds, resampling, fill, fusion, alignment, derivation, reports
    plans      jobs that read a table folder and compose the stages end to end
    streaming  Structured Streaming versions of conversion, resampling and alerts
"""

__version__ = "0.1.0"
