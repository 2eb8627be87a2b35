"""Models trained on the feeds and on historical review labels. Each job persists its fitted model."""
