"""Feature preparation, logistic regression and ranking metrics on MLlib."""
