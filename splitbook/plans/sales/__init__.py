"""Invoices and credited sales, the inputs to billing and payouts."""
