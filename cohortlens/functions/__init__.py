"""Column-level building blocks: keys, cohort parsing, dates and numbers."""
