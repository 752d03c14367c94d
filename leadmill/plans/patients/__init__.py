"""Analyses of the patients and companies linked to leads."""
