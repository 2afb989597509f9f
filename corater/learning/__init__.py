"""Models trained on ratings, as opposed to count-based models."""
