"""Feature encoding and churn model training, evaluation and explainability."""
