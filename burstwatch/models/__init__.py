"""Models trained on traffic data. Each is saved to a directory and loaded from it for inference."""
