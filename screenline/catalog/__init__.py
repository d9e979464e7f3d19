"""Field catalog: the columns and decoding rules for each revision of the report table.

Each profile reproduces its revision exactly, including known bugs, because published figures
depend on it. Each also has a ``<profile>_corrected`` variant that fixes those bugs.
"""

from screenline.catalog import by_form, current, ungated
from screenline.catalog.by_form import BY_FORM
from screenline.catalog.current import CURRENT, DRAFT
from screenline.catalog.fields import Profile
from screenline.catalog.ungated import UNGATED

__all__ = [
    "BY_FORM",
    "CURRENT",
    "DRAFT",
    "PROFILES",
    "UNGATED",
    "Profile",
    "profile_named",
]

_CORRECTIONS_BY_PROFILE = {
    CURRENT: current.CORRECTIONS,
    DRAFT: current.CORRECTIONS,
    BY_FORM: by_form.CORRECTIONS,
    UNGATED: ungated.CORRECTIONS,
}

PROFILES = {
    variant.name: variant
    for profile, corrections in _CORRECTIONS_BY_PROFILE.items()
    for variant in (profile, profile.revised(f"{profile.name}_corrected", *corrections))
}


def profile_named(name: str) -> Profile:
    """Look up a profile by name, or raise a ``ValueError`` listing the valid names."""
    if name not in PROFILES:
        raise ValueError(f"unknown profile {name!r}; choose from {', '.join(PROFILES)}")
    return PROFILES[name]
