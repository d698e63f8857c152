"""Readers for the raw sheets and writers for results."""
