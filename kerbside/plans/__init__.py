"""Workflows, ready-made pipelines and reports, each a plain DataFrame plan."""
