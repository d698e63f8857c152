"""Accounts receivable and client payment behavior."""
