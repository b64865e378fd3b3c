"""Carrier load reports: consolidation, enrichment with dwell time and risk, and data quality alerts."""
