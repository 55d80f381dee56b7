"""Purchase classifier: MLlib gradient-boosted trees, trained on all candidates or per category."""
