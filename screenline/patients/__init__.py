"""Longitudinal patient data: histories, lab results, appointments, treatment and cancer."""
