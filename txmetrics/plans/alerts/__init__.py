"""Scoring of transaction legs against baselines, plus reports and pattern detection for analysts."""
