"""Identifiers and dates shared across the programme's reports."""

from datetime import date

# Encounter types of the three forms that the programme reports on.
SCREENING = 69
DYSPLASIA = 70
PATHOLOGY = 147
CLINICAL_FORMS = (SCREENING, DYSPLASIA, PATHOLOGY)

# Person attribute types.
TEST_FLAG = 28
CONTACT_HANDLE = 10
CARD_NUMBER = 40

# To keep reports reproducible, jobs compute ages and overdue status from an ``as_of`` date rather
# than the system clock. It defaults to the date of the current extract.
RUN_DATE = date(2024, 6, 15)
