"""Models that impute missing values in the layers. Each is saved in the store to score new rows without retraining."""
