"""Models trained on form data: risk scores, volume forecasts, segments, finding sets and themes."""
