"""mulewatch: account-risk analytics on Spark.

Turns raw bank transactions and account dimensions into per-account risk
features, graph measures, model scores and suspicious time windows, as plain
DataFrame jobs that scale with the cluster.

Layout:
    functions/  Column expressions (time parsing, ratios, distances, binning).
    sources/    Table reading, parsing, compaction, upserts and CSV export.
    operators/  Reusable relational building blocks: skew-safe ordered
                positions, quality checks, sampling, metrics, graph algorithms.
    plans/      The domain jobs: transaction, temporal, location, graph,
                recurring-credit and static features, reports, windows, models.
    streaming/  Structured Streaming versions of the per-account counters.
    jobs.py     One entry point per job, taking (spark, data_dir).
"""

__version__ = "0.1.0"
