"""Marketplace seller funnel: staging, audits, seller summary, funnel fact and reports."""
