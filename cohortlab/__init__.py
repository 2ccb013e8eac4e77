"""Multi-site classifier validation, cohort building and outlier screening as Spark DataFrame jobs."""
