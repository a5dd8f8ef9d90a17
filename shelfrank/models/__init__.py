"""Relevance models.

Every ``fit_*`` function takes a DataFrame with the twelve features and ``relevance``, and returns a
model whose ``score(features, output)`` adds a prediction column to any feature DataFrame.
"""
