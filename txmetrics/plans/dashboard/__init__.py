"""Monitoring dashboard panels."""
