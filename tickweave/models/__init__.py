"""Anomaly detection models. Spark builds the features and distributes both training and scoring."""
