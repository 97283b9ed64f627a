"""splitlens: A/B-test measurement on Spark.

The package turns experiment exposures, identities, accounts and finance
records into per-user outcomes, rolls them up by variant and segment, and
compares every treatment with its control (two-proportion z-tests, Welch
t-tests, Beta-Binomial posteriors). Every operator is a plain
``DataFrame -> DataFrame`` transformation that covers all experiments in one
job; nothing user-level is collected to the driver.

Subpackages:

- ``sources``: declared schemas, readers (Parquet, CSV, catalog) and sinks.
- ``functions``: column expressions (p-values, hashed random draws, dates).
- ``operators``: cohort, aggregation, comparison, inference, assignment,
  funnel and deep-dive transformations.
- ``plans``: end-to-end jobs and ready-made queries over a table folder.
- ``streaming``: incremental first-exposure and finance-date state.
"""

__version__ = "0.1.0"
