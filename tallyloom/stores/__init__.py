"""Tables that persist across runs and update incrementally, one batch (delivery) or step at a time."""
