"""Analyses of how published reports change: what is edited, when, where and with what impact."""
