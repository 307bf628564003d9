"""Data quality audits that detect constraint violations in raw inputs before loading."""
