"""Models fitted on historical runs to tune the sizing and request rate of future runs."""
