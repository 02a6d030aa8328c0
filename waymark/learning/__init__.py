"""Machine learning models trained on staged data and evaluated on holdout rows."""
