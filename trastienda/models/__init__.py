"""Customer, article and demand models, with distributed training and scoring.

Predictive models are validated on every run: they train on one period or group of members and
return predictions alongside the actual outcomes of a holdout set.
"""
