"""Marketing and sales planning models trained on the silver invoice lines."""
