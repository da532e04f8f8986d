"""DataFrame-in, DataFrame-out operators of the alerting job."""
