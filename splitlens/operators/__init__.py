"""DataFrame-to-DataFrame operators: cohort, rollups, comparisons, inference, funnel, deep dive."""
