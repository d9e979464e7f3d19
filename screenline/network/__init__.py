"""Network analysis of the programme's locations, and patient record linkage."""
