"""Fit, apply, evaluate and compare vocabularies and classifiers."""
