"""Shared column expressions: roles, distributions, quantiles, ranks and moments."""
