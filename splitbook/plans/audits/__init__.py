"""Data quality audits that flag sheet entries for manual correction."""
