"""Training, model selection, tuning, persistence and inference for failure classifiers."""
