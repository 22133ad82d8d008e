"""Models trained on listening behaviour."""
