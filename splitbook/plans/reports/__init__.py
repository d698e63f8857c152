"""Management reports on fees and recruiter performance."""
