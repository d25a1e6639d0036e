"""Small models trained on the service's own tables.

Spark reduces the training data to fixed-size aggregates, and NumPy solves for the parameters using only those.
"""
