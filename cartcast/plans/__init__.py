"""Multi-step pipelines that combine operators, models and stored tables."""
