"""The scaler, the four classifiers, and the saved model bundle that uses them for scoring."""
