"""Read-only reports on the feeds, the topics, the model and the loaded articles."""
