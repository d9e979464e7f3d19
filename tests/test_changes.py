"""Test applying the change feed to a full encounter table."""

import pytest

from screenline.operators.changes import apply_changes
from tests.comparing import sorted_rows
from tests.test_plans import count_shuffled_forms


@pytest.mark.parametrize("size", [500, 5000])
def test_only_changed_forms_are_shuffled(at_scale, size):
    forms_df = at_scale.range(size).selectExpr(
        "id AS encounter_id", "string(id) AS obs"
    )
    changes_df = at_scale.createDataFrame(
        [(-1, "added", False), (0, "edited", False), (1, "gone", True)],
        "encounter_id bigint, obs string, deleted boolean",
    )
    merged_df = apply_changes(forms_df, changes_df)
    assert count_shuffled_forms(merged_df) <= 2
    unchanged_rows = [(n, str(n)) for n in range(2, size)]
    assert sorted_rows(merged_df) == [(-1, "added"), (0, "edited"), *unchanged_rows]
