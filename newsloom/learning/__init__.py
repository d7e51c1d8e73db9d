"""Models trained on the labelling model's stored labels, so that fewer articles need a model call."""
