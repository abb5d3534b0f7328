"""Jobs on raw export files of campaign calls."""
