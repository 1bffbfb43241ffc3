"""Rule-based anomaly detectors, and their evaluation against labels."""
