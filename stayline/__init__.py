"""Customer churn, retention and lifetime-value analytics on Apache Spark."""
