"""Screening-outreach call log: cleaning, reach and compliance metrics, grouped tests."""
