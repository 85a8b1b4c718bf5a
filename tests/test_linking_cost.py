"""Record linkage limits its work to records that have a candidate match."""

from tests.frames import create_df, create_raw_df, record, rows
from tests.shuffles import create_shuffle_session, find_plan_operators, capture_writes
from tidyvault.plans.identity.entities import link_records
from tidyvault.plans.staging.standardize import stage
from tidyvault.sources import scratch
from tidyvault.sources.schemas import REVIEWED_PAIRS


def test_unique_contacts_produce_no_variants_and_joins_sort_on_numeric_keys(
    spark, monkeypatch
):
    session = create_shuffle_session(spark)
    written = capture_writes(monkeypatch, scratch)
    duplicate_rows = [
        record(n, email="same@example.com", birth_date=None) for n in range(1, 4)
    ]
    unrelated_rows = [record(n, birth_date=None) for n in range(4, 50)]
    staged = stage(create_raw_df(session, duplicate_rows + unrelated_rows))
    linked = link_records(staged, create_df(session, REVIEWED_PAIRS, []))

    assert dict(rows(linked, "raw_id", "entity_id")) == {
        n: n if n > 3 else 1 for n in range(1, 50)
    }
    (variants,) = [df for df in written if df.columns[-2:] == ["first", "size"]]
    assert rows(variants, "first", "size") == [(1, 3)]
    joins = [
        join for df in written for join in find_plan_operators(df, "SortMergeJoin")
    ]
    assert {join.leftKeys().head().dataType().typeName() for join in joins} == {"long"}
