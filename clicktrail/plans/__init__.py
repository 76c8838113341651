"""Lazy query plans that compose the operators into channel reports and session facts."""
