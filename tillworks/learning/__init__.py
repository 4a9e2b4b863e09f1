"""Machine learning models trained on the marts: clustering, classification, forecasting and lifetime value.

Predictive models train only on data known before a cutoff and predict the period after it. The actual outcome is
returned with each prediction for holdout evaluation.
"""
