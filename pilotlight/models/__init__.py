"""Models for readings and alerts, with training and inference on the cluster."""
