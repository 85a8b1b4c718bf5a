from tests.comparing import run_sql
from tests.folders import run_on_all_datasets
from tests.frames import create_raw_df, record
from tidyvault.plans.quality.junk import rank_junk
from tidyvault.plans.quality.queries import detect_junk_records
from tidyvault.plans.staging.standardize import stage
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import RAW_CUSTOMERS
from tidyvault.sql import build_query_sql

# Synthetic junk values, each paired with the signals that may flag it.
INJECTED_ANOMALIES = [
    ({"first_name": "asdfghjkl"}, {"FIRST_NAME_UNUSUAL"}),
    ({"first_name": "zzzzzz"}, {"FIRST_NAME_UNUSUAL"}),
    ({"last_name": "wqxkjh"}, {"LAST_NAME_UNUSUAL"}),
    ({"first_name": "NULL"}, {"NAME_PLACEHOLDER"}),
    ({"phone": "11111111111"}, {"PHONE_REPETITIVE"}),
    ({"birth_date": "1111-11-11"}, {"BIRTH_DECADE_RARE"}),
]


@run_on_all_datasets
def test_all_valid_records_are_ranked_by_score(spark, data_dir):
    ranked = detect_junk_records(spark, data_dir).collect()
    valid_ids = [
        row[0] for row in run_sql(data_dir, build_query_sql("accepted_records"))
    ]
    assert sorted(row.raw_id for row in ranked) == sorted(valid_ids)
    assert [row.junk_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert ranked == sorted(ranked, key=lambda row: (-row.junk_score, row.raw_id))


def test_injected_anomalies_are_flagged_and_overall_flag_rate_is_low(
    spark, sample_data
):
    [common_names] = run_sql(
        sample_data,
        "SELECT mode(first_name), mode(last_name) FROM raw_customers "
        "WHERE trim(first_name) <> '' AND trim(last_name) <> ''",
    )

    def make_record(raw_id, **overrides):
        defaults = {
            "first_name": common_names[0],
            "last_name": common_names[1],
            "phone": f"05321476{-raw_id:03}",
        }
        return record(
            raw_id,
            **defaults | {"birth_date": f"{1955 + raw_id % 40}-07-09"} | overrides,
        )

    injected_rows = [
        make_record(-n, **anomaly)
        for n, (anomaly, _) in enumerate(INJECTED_ANOMALIES, start=1)
    ]
    injected_rows += [make_record(-n, phone="05327418096") for n in range(100, 160)]
    raw = read_table(spark, sample_data, RAW_CUSTOMERS).union(
        create_raw_df(spark, injected_rows)
    )
    ranked = {row.raw_id: row for row in rank_junk(stage(raw)).collect()}

    for n, (_, signals) in [
        *enumerate(INJECTED_ANOMALIES, start=1),
        (100, (None, {"PHONE_SHARED"})),
    ]:
        assert ranked[-n].is_suspect and ranked[-n].main_signal in signals
    assert sum(row.is_suspect for row in ranked.values()) < 0.08 * len(ranked)
