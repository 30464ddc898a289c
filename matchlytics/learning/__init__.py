"""Predictive models and player segmentation.

Each predictive model trains only on data before a cutoff and returns its predictions alongside the
actual outcomes after it, so every run is also a holdout evaluation.
"""
