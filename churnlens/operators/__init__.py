"""DataFrame -> DataFrame building blocks of the churn jobs."""
