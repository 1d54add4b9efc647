"""DataFrame transformations and estimators."""
