"""Asking price models. Spark aggregates the data, leaving only a few coefficients to solve for."""
