"""Individual preparation steps exposed as standalone jobs, so each output can be inspected."""
