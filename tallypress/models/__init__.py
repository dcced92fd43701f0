"""Models trained on votes and logs, with their evaluation metrics."""
