"""Average speed enforcement: derive passes, verdicts and evidence from camera readings."""
