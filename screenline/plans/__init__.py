"""Jobs that build, incrementally refresh (per patient) and monitor the report table."""
