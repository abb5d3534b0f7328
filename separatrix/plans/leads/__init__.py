"""Jobs that apply models trained on historical calls to the feed of leads yet to be called."""
