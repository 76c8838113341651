"""Audits and breakdowns built on normalized events and attributed sessions."""
