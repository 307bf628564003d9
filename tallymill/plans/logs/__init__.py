"""Error spike alerting and root cause analysis for mobile game application logs."""
