"""Programme indicators: screening volumes, results, treatment, coverage and pathology."""
