"""Dataclasses and helpers for declaring a profile's report columns. Metadata only, no Spark."""

from dataclasses import dataclass, replace
from enum import Enum, auto

from screenline.functions.packed import Codes, Concept, head, to_code_map

TEXT = "string"
TIME = "timestamp_ntz"


@dataclass(frozen=True, kw_only=True)
class Field:
    """A report column, populated only for ``forms``, or for all forms if ``forms`` is empty.

    A base ``Field`` is an always-null column kept in the schema for downstream consumers.
    """

    name: str
    sql_type: str
    forms: tuple[int, ...] = ()


@dataclass(frozen=True, kw_only=True)
class CodedField(Field):
    """A column holding the code of the first answer in ``rules`` that is present on the form.

    ``by_prefix`` enables prefix matching on answer ids. For forms outside ``forms``, answers in
    ``on_any_form`` are still decoded; otherwise the value defaults to ``off_form``.
    """

    concept: Concept
    rules: tuple[tuple[int, int], ...]
    by_prefix: bool = False
    on_any_form: tuple[int, ...] = ()
    off_form: int | None = None

    @property
    def answers(self) -> tuple[int, ...]:
        """The answer ids in priority order."""
        return tuple(answer for answer, _ in self.rules)

    def with_answer(self, new_id: int, *, instead_of: int) -> "CodedField":
        """Return a copy with one answer id replaced, preserving its code and priority."""
        rules = (
            (new_id if answer == instead_of else answer, code)
            for answer, code in self.rules
        )
        return replace(self, rules=tuple(rules))


class Reading(Enum):
    """How a :class:`ValueField` extracts its value from its concept's tokens."""

    FIRST = auto()
    ALL = auto()
    LEADING_DIGITS = auto()
    OBSERVED_AT = auto()


@dataclass(frozen=True, kw_only=True)
class ValueField(Field):
    """A column extracted from the form and cast to ``sql_type``.

    If ``guard`` is set, the column is populated only when the form contains that substring.
    """

    concept: Concept
    reading: Reading
    guard: str | None = None


def coded(
    name: str, concept: Concept, codes: Codes, *, sql_type: str, **options
) -> CodedField:
    """Create a single-choice field from an answer list (coded from 1) or an answer-to-code map."""
    rules = tuple(to_code_map(codes).items())
    return CodedField(
        name=name, sql_type=sql_type, concept=concept, rules=rules, **options
    )


def first(
    name: str, concept: Concept, sql_type: str, guard: str | None = None
) -> ValueField:
    """Create a field that extracts the first value of a concept."""
    mode = Reading.FIRST
    return ValueField(
        name=name, sql_type=sql_type, concept=concept, reading=mode, guard=guard
    )


def concatenated_field(name: str, concept: Concept) -> ValueField:
    """Create a field that concatenates a concept's values, for multi-select or free text."""
    return ValueField(name=name, sql_type=TEXT, concept=concept, reading=Reading.ALL)


def unsigned_field(name: str, concept: Concept, sql_type: str) -> ValueField:
    """Create a field that parses the leading digits of a concept's first value."""
    return ValueField(
        name=name, sql_type=sql_type, concept=concept, reading=Reading.LEADING_DIGITS
    )


def obs_time_field(name: str, concept: Concept, guard: str | None = None) -> ValueField:
    """Create a field for the observation timestamp of a result recorded on the form."""
    mode = Reading.OBSERVED_AT
    guard = guard or head(concept)
    return ValueField(
        name=name, sql_type=TIME, concept=concept, reading=mode, guard=guard
    )


def assign_forms(forms: list[int], *fields: Field) -> tuple[Field, ...]:
    """Return copies of the fields restricted to the given forms."""
    return tuple(replace(field, forms=tuple(forms)) for field in fields)


@dataclass(frozen=True)
class Profile:
    """One revision of the report table: its decoded columns, in output order.

    ``return_field`` names the column used as a visit's return date on the previous and next visits.
    """

    name: str
    return_field: str
    fields: tuple[Field, ...]

    @property
    def table_name(self) -> str:
        """The profile's table name, also used as its key in the run log."""
        return f"flat_{self.name}"

    def field(self, name: str) -> Field:
        """Look up a field by name, or raise a ``KeyError``."""
        for field in self.fields:
            if field.name == name:
                return field
        raise KeyError(f"profile {self.name} has no field {name}")

    def fields_on(self, form: int) -> tuple[Field, ...]:
        """Return the fields that apply to the given encounter type."""
        return tuple(
            field for field in self.fields if not field.forms or form in field.forms
        )

    def revised(self, name: str, *overrides: Field) -> "Profile":
        """Return a new profile in which each override replaces the field with the same name."""
        replacements = {self.field(field.name): field for field in overrides}
        fields = tuple(replacements.get(field, field) for field in self.fields)
        return replace(self, name=name, fields=fields)
