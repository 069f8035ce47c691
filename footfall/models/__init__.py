"""Machine learning models trained on the logs. All training runs on Spark."""
