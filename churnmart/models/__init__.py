"""Statistical models of churn, usage, feedback and revenue, fitted on Spark."""
