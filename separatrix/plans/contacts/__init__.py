"""Jobs on marketing campaign call records."""
