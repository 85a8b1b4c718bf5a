import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.frames import rows
from tests.shuffles import get_shuffled_columns, create_shuffle_session
from tidyvault.operators import id_sets

FLAG_CONDITIONS = {"listed": "true", "chosen": "choice"}


@pytest.mark.parametrize("broadcast", [True, False])
def test_flags_match_set_membership(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(id_sets, "MAX_BROADCAST_KEYS", 1)
    session = create_shuffle_session(spark)
    ids = [*range(-130, 130), 3, None, -(2**63), 2**63 - 1]
    lookup_rows = [(n, n % 2 == 0) for n in range(-129, 200, 3)]
    lookup_rows += [(3, True), (4, None), (None, True), (-1, True), (2**63 - 1, False)]
    flagged = id_sets.flag_ids(
        session.createDataFrame([(n, "text") for n in ids], "id long, payload string"),
        "id",
        session.createDataFrame(lookup_rows, "id long, choice boolean"),
        {name: F.expr(condition) for name, condition in FLAG_CONDITIONS.items()},
    )
    listed_ids = {n for n, _ in lookup_rows} - {None}
    chosen_ids = {n for n, choice in lookup_rows if choice} - {None}
    assert_same_rows(
        rows(flagged), [(n, "text", n in listed_ids, n in chosen_ids) for n in ids]
    )
    assert ("payload" not in get_shuffled_columns(flagged)) == broadcast
