"""Task durations computed from the START and END markers that tasks emit."""
