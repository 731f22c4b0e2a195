"""Machine learning models trained on order data. Predictions are evaluated on a later holdout period."""
