"""Change history for deals and plans, and incremental updates to stored tables."""
