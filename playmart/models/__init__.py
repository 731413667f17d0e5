"""Predictive models, each evaluated on holdout data against a simple baseline."""
