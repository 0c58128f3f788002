"""Models that impute missing catalogue values, segment games and detect anomalous edits.

Each supervised model is evaluated on a holdout set of games excluded from training.
"""
