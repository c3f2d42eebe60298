"""The reply model: features, folds, exact AUC, boosted trees, and the training and scoring jobs."""
