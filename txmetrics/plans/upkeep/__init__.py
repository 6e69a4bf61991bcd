"""Maintenance jobs for stored outputs: audits, reconciliation and compaction."""
