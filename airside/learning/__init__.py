"""Models trained on the archive: delay prediction, airport clustering and traffic forecasting."""
