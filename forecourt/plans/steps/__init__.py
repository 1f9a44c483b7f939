"""Listing-specific pipeline steps that are shared across jobs and do not run standalone."""
