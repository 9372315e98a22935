"""Analyses of the spike scores: correlation, calibration, confounding and breadth."""
