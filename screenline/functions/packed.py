"""Expressions over packed observation strings such as ``!!9434=703!! ## !!5096=2021-03-08!!``.

A packed string is split on the separator into *pieces*. A piece that starts with ``!!``, digits and
``=`` is a *token*: the digits are its concept, and the rest, with ``!!`` removed, is its value. The
format has no escaping, so free text is truncated at the first separator. A concept may repeat.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = " ## "
BOUNDARY = "!!"
TOKEN_PREFIX_PATTERN = r"\A!![0-9]+="

Concept = int | str
Codes = Mapping[int, int | str] | Sequence[int]


def head(concept: Concept) -> str:
    """Return the token prefix for a concept."""
    return f"{BOUNDARY}{concept}="


def token(concept: Concept, answer: int) -> str:
    """Format a concept and answer as a complete token."""
    return f"{head(concept)}{answer}{BOUNDARY}"


def pieces(packed_col: Column | str = "obs") -> Column:
    """Split a packed string into pieces in source order, including empty and malformed ones."""
    return F.split(packed_col, SEPARATOR)


def distinct_items(delimited_col: Column | str) -> Column:
    """Return the distinct non-empty items of a delimited list, such as the tests in an order."""
    return F.array_distinct(F.array_remove(pieces(delimited_col), ""))


def tokens(
    packed_col: str = "obs", concepts: Iterable[Concept] | None = None
) -> Column:
    """Extract the tokens in source order, optionally filtered to ``concepts``."""
    if concepts is None:
        return F.filter(
            pieces(packed_col), lambda piece: piece.rlike(TOKEN_PREFIX_PATTERN)
        )
    # Matching at separators avoids copying unwanted pieces. A piece's leading "##" is consumed so
    # that it cannot combine with the end of the preceding separator and match as another separator.
    pattern = f" ## (?:##|(!!{_concept_pattern(concepts)}=(?:[^ ]++| (?!## ))*+))"
    matches = F.regexp_extract_all(
        F.concat(F.lit(SEPARATOR), packed_col), F.lit(pattern), 1
    )
    return F.array_remove(matches, "")


def concept_of(token_text: Column | str) -> Column:
    """Extract a token's concept as a string, so ``000`` and ``0`` are different concepts."""
    return F.substr(F.substring_index(token_text, "=", 1), F.lit(len(BOUNDARY) + 1))


def token_value(token_text: Column | str) -> Column:
    """Extract a token's value."""
    return _extract_value(token_text, F.instr(token_text, "=") + 1)


def unwrapped(token_text: Column | str) -> Column:
    """Strip a token's boundary markers to get ``concept=value``, a cheap composite grouping key."""
    return F.replace(token_text, F.lit(BOUNDARY))


def split_concept_value(answer_col: str) -> dict[str, Column]:
    """Split an :func:`unwrapped` token into ``concept`` and ``value`` columns."""
    return {
        "concept": F.substring_index(answer_col, "=", 1),
        "value": F.substr(answer_col, F.instr(answer_col, "=") + 1),
    }


def first_value(
    concept: Concept, packed_col: str = "obs", *, among: str | None = None
) -> Column:
    """Return a concept's first value, or null if the concept is absent.

    ``among`` names a precomputed :func:`tokens` column to search instead, to avoid reparsing.
    """
    first_token = F.get(_concept_tokens(concept, packed_col, among), 0)
    return _extract_value(first_token, F.lit(len(head(concept)) + 1))


def all_values(concept: Concept, *, among: str | None = None) -> Column:
    """Join a concept's values with the separator, keeping duplicates; null if it is absent."""
    concept_tokens = _concept_tokens(concept, "obs", among)
    start = F.lit(len(head(concept)) + 1)
    values = F.transform(concept_tokens, lambda text: _extract_value(text, start))
    return F.when(F.array_size(concept_tokens) > 0, F.array_join(values, SEPARATOR))


def has_text(text: str) -> Column:
    """Check whether ``obs`` contains the substring ``text``; false if ``obs`` is null."""
    return F.coalesce(F.contains("obs", F.lit(text)), F.lit(False))


def has_answer(concept: Concept, answer: int) -> Column:
    """Check whether ``obs`` contains this exact answer for a concept."""
    return has_text(token(concept, answer))


def has_answer_prefix(concept: Concept, answer: int) -> Column:
    """Like :func:`has_answer`, but match any value that starts with the answer's digits."""
    return has_text(f"{head(concept)}{answer}")


def has_concept(concept: Concept) -> Column:
    """Check whether ``obs`` contains a concept, with any value."""
    return has_text(head(concept))


def has_numeric(concept: Concept) -> Column:
    """Check whether any value of a concept starts with a digit."""
    any_numeric = F.exists(
        tokens("obs", [concept]), lambda text: token_value(text).rlike(r"\A[0-9]")
    )
    return F.coalesce(any_numeric, F.lit(False))


def has_any_answer(answers: Mapping[Concept, Iterable[int]]) -> Column:
    """Check in a single pass whether ``obs`` contains any of the answers listed per concept."""
    pattern = "|".join(
        f"{concept}={answer}" for concept in answers for answer in answers[concept]
    )
    return F.coalesce(F.col("obs").rlike(f"!!(?:{pattern})!!"), F.lit(False))


def given_answers(concepts: Iterable[Concept] | None = None) -> Column:
    """Extract in a single pass every ``concept=answer`` pair that :func:`has_answer` matches."""
    return F.regexp_extract_all(
        "obs", F.lit(f"!!({_concept_pattern(concepts)}=[0-9]++)(?=!!)"), 1
    )


def to_code_map(codes: Codes) -> dict[int, int | str]:
    """Build an answer-to-code mapping. A sequence of answers is numbered from 1."""
    if isinstance(codes, Mapping):
        return dict(codes)
    return {answer: code for code, answer in enumerate(codes, start=1)}


def decode_answer(
    concept: Concept, codes: Codes, *, given: str | None = None
) -> Column:
    """Return the code of the first matching answer in ``codes``, regardless of token order.

    ``given`` names a precomputed :func:`given_answers` column. Searching it is several times faster
    than rescanning the string, which is worthwhile once a projection has more than a few rules.
    """
    if given is None:
        return _first_match(f"contains(obs, '{head(concept)}{{}}{BOUNDARY}')", codes)
    return _first_match(f"array_contains({given}, '{concept}={{}}')", codes)


def decode_answer_by_prefix(concept: Concept, codes: Codes) -> Column:
    """Like :func:`decode_answer`, but match answers by prefix, as in :func:`has_answer_prefix`."""
    return _first_match(f"contains(obs, '{head(concept)}{{}}')", codes)


def _concept_pattern(concepts: Iterable[Concept] | None) -> str:
    return "[0-9]++" if concepts is None else f"(?:{'|'.join(map(str, concepts))})"


def _first_match(condition_template: str, codes: Codes) -> Column:
    # A catalog has hundreds of rules; a single CASE string avoids a JVM call per subexpression.
    when_clauses = (
        f"WHEN {condition_template.format(answer)} THEN {code!r}"
        for answer, code in to_code_map(codes).items()
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def _concept_tokens(concept: Concept, packed_col: str, among: str | None) -> Column:
    if among is None:
        return tokens(packed_col, [concept])
    return F.filter(among, lambda text: text.startswith(head(concept)))


def _extract_value(token_text: Column | str, start: Column) -> Column:
    return F.replace(F.substr(token_text, start), F.lit(BOUNDARY))
