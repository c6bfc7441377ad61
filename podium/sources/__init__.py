"""Inputs: raw tables, the landed-object listing and CSV parsing."""
