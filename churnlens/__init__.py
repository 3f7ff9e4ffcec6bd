"""churnlens: customer churn and retention analytics as Spark DataFrame jobs.

The package turns a raw subscriber export, a stream of scoring requests and
recorded plan-writer replies into cleaned tables, model features, churn
scores, survival estimates, Shapley attributions, risk segments, retention
plans and portfolio reports.  Every step is a DataFrame operator that runs on
Spark; fitted state (quartiles, a tree ensemble, a hazard model) is small and
travels to executors as literals inside the plan.

Layout:
    sources/    readers and writers for the input tables and saved models
    functions/  column-expression helpers (text cleaning, tiers, formatting)
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs of (spark, data_dir) -> DataFrame
    streaming/  Structured Streaming versions of the request jobs
"""

__version__ = "0.1.0"
