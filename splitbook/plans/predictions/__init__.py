"""Predictive jobs: client payment timing, recruiter sales forecasts and recruiter segmentation."""
