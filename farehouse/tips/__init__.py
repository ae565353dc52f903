"""The tip model: features, training, scoring and evaluation."""
