"""Jobs that evaluate scores from external models."""
