"""Models for imputing missing values in the impression table and forecasting traffic."""
