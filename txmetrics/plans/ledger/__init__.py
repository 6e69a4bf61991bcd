"""Funds checks, settlement and statements."""
