"""Operators: DataFrame -> DataFrame steps of the layers, the analyses and the checks."""
