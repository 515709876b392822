"""Models trained on the archive and stored metrics. Supervised models use the last day as the test set."""
