"""Feature, quality, training, model and metric operators: DataFrame to DataFrame functions."""
