"""Models trained on traffic data and analyst verdicts."""
