"""Financial distress models: preprocessing, estimators, cross-validation and the saved model bundle."""
