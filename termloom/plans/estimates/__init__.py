"""Estimation and prediction jobs. They are tested for accuracy and have no reference SQL."""
