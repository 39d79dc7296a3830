"""Models trained on warehouse data. Each job publishes its model and predictions, with metrics in the run report."""
