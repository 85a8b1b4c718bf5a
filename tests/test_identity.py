from collections import defaultdict
from datetime import date, datetime
from itertools import combinations

from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.folders import run_on_all_datasets
from tests.frames import create_df, create_raw_df, record, rows
from tidyvault.plans.identity import entities, matcher, queries
from tidyvault.plans.identity.near_duplicates import near_duplicate_pairs
from tidyvault.plans.staging.standardize import stage
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import RAW_CUSTOMERS, REVIEWED_PAIRS
from tidyvault.sql import build_query_sql

TRAINING_CUTOFF = queries.SCORING_STARTS
HOLDOUT_PAIRS_SQL = (
    f"SELECT * FROM reviewed_pairs WHERE queued_at >= '{TRAINING_CUTOFF}'"
)


@run_on_all_datasets
def test_near_duplicates_match_brute_force_comparison(spark, data_dir):
    ascii_map = str.maketrans("çğıöşü", "cgiosu")
    records_by_birth_date = defaultdict(list)
    for raw_id, first_name, last_name, email, _, birth_date, _ in sorted(
        run_sql(data_dir, build_query_sql("stage_customers"))
    ):
        if first_name and birth_date and last_name != "Unknown":
            name = (
                f"{first_name} {last_name}".replace("İ", "i")
                .lower()
                .translate(ascii_map)
            )
            records_by_birth_date[birth_date].append((raw_id, name, email))
    expected = [
        (id_a, id_b, distance)
        for records in records_by_birth_date.values()
        for (id_a, name_a, email_a), (id_b, name_b, email_b) in combinations(records, 2)
        if email_a is None or email_a != email_b
        if (distance := brute_force.edit_distance(name_a, name_b)) <= 1
    ]
    assert_same_rows(rows(queries.near_duplicate_customers(spark, data_dir)), expected)


def test_exact_duplicates_are_not_compared_pairwise(spark):
    duplicate_count = 200_000
    duplicates = create_raw_df(spark, [record(0)]).withColumn(
        "raw_id", F.explode(F.sequence(F.lit(1), F.lit(duplicate_count)))
    )
    raw = duplicates.union(create_raw_df(spark, [record(-1, first_name="Eca")]))
    assert rows(
        near_duplicate_pairs(stage(raw)).groupBy("raw_id_a", "edit_count").count()
    ) == [(-1, 1, duplicate_count)]


@run_on_all_datasets
def test_identity_clusters_match_brute_force_connected_components(spark, data_dir):
    unusable_flags = {
        raw_id: flags
        for raw_id, *flags in run_sql(data_dir, build_query_sql("unusable_fields"))
    }
    records_by_contact = defaultdict(dict)
    for raw_id, _, _, email, phone, birth_date, _ in run_sql(
        data_dir, build_query_sql("stage_customers")
    ):
        for contact, is_unusable in zip((email, phone), unusable_flags[raw_id]):
            if not is_unusable:
                records_by_contact[contact][raw_id] = birth_date
    edges = [
        pair
        for group in records_by_contact.values()
        if len(set(group.values()) - {None}) <= 20
        for pair in combinations(group, 2)
    ]
    actual = rows(queries.customer_identity_clusters(spark, data_dir))
    assert_same_rows(
        actual, brute_force.find_connected_components(unusable_flags, edges)
    )


@run_on_all_datasets
def test_every_holdout_pair_gets_a_match_probability(spark, data_dir):
    scored = queries.duplicate_pair_model(spark, data_dir).collect()
    assert sorted(row.pair_id for row in scored) == sorted(
        pair[0] for pair in run_sql(data_dir, HOLDOUT_PAIRS_SQL)
    )
    assert all(0 <= p <= 1 and is_match == (p >= 0.5) for _, p, is_match in scored)


def test_pair_scores_agree_with_holdout_labels_and_are_symmetric(spark, sample_data):
    pairs = read_table(spark, sample_data, REVIEWED_PAIRS)
    staged = stage(read_table(spark, sample_data, RAW_CUSTOMERS))
    scored = rows(matcher.score_newer_pairs(pairs, staged, TRAINING_CUTOFF))

    labels = {
        pair[0]: pair[3]
        for pair in run_sql(sample_data, HOLDOUT_PAIRS_SQL)
        if pair[3] is not None
    }
    correct = [
        is_match == labels[pair_id]
        for pair_id, _, is_match in scored
        if pair_id in labels
    ]
    assert len(correct) >= 200 and sum(correct) / len(correct) >= 0.95

    masked_label = F.when(
        F.col("queued_at") < F.lit(str(TRAINING_CUTOFF)).cast("timestamp_ntz"),
        F.col("same_person"),
    )
    swapped_pairs = pairs.withColumns(
        {
            "raw_id_a": F.col("raw_id_b"),
            "raw_id_b": F.col("raw_id_a"),
            "same_person": masked_label,
        }
    )
    assert_same_rows(
        rows(matcher.score_newer_pairs(swapped_pairs, staged, TRAINING_CUTOFF)), scored
    )


def test_value_is_a_placeholder_only_if_shared_by_many_people(spark):
    same_name_rows = [record(n, birth_date="1985-03-14") for n in range(30)]
    placeholder_rows = [
        record(n, first_name="E" * n, birth_date="1900-01-01") for n in range(30, 45)
    ]
    profiles = matcher.build_match_profiles(
        stage(create_raw_df(spark, same_name_rows + placeholder_rows))
    )
    assert sorted(rows(profiles.dropna(subset="birth_date"), "raw_id")) == [
        (n,) for n in range(30)
    ]


def test_low_frequency_placeholder_is_nulled(spark):
    placeholder_rows = [
        record(n, first_name="E" * n, phone="05550000000") for n in range(1, 21)
    ]
    raw = create_raw_df(
        spark, placeholder_rows + [record(n) for n in range(21, 20_001)]
    )
    without_phone = matcher.build_match_profiles(stage(raw)).filter("phone IS NULL")
    assert sorted(rows(without_phone, "raw_id")) == [(n,) for n in range(1, 21)]


def test_name_alone_does_not_link_and_new_records_do_not_split_entities(
    spark, sample_data
):
    def make_record(raw_id, **overrides):
        defaults = {
            "first_name": "Quirin",
            "last_name": "Wexford",
            "birth_date": "1971-02-23",
        }
        return record(raw_id, **defaults | {"phone": f"0599{-raw_id:07}"} | overrides)

    initial_rows = [
        make_record(-1),
        make_record(-2),
        make_record(-3, birth_date=None, city="Van"),
    ]
    new_rows = [
        make_record(-4, birth_date="1999-09-19"),
        make_record(-5, first_name="Ulrike"),
    ]
    raw = read_table(spark, sample_data, RAW_CUSTOMERS)
    pairs = read_table(spark, sample_data, REVIEWED_PAIRS)
    before, after = (
        dict(
            rows(
                entities.link_records(stage(raw.union(injected)), pairs),
                "raw_id",
                "entity_id",
            )
        )
        for injected in (
            create_raw_df(spark, initial_rows),
            create_raw_df(spark, initial_rows + new_rows),
        )
    )
    assert [after[-n] for n in range(1, 6)] == [-2, -2, -3, -4, -5]
    assert before.items() <= after.items()


def test_entities_agree_with_holdout_labels(spark, sample_data):
    staged = stage(read_table(spark, sample_data, RAW_CUSTOMERS))
    training_pairs = read_table(spark, sample_data, REVIEWED_PAIRS).filter(
        f"queued_at < '{TRAINING_CUTOFF}'"
    )
    entity_ids = dict(
        rows(entities.link_records(staged, training_pairs), "raw_id", "entity_id")
    )

    for label in (True, False):
        holdout_pairs = run_sql(
            sample_data, f"{HOLDOUT_PAIRS_SQL} AND same_person = {label}"
        )
        correct = [
            (entity_ids[a] == entity_ids[b]) == label for _, a, b, *_ in holdout_pairs
        ]
        assert sum(correct) / len(correct) >= 0.92


@run_on_all_datasets
def test_master_records_account_for_every_raw_record(spark, data_dir):
    masters = queries.resolve_customer_entities(spark, data_dir).collect()
    raw_ids = {
        raw_id for (raw_id,) in run_sql(data_dir, "SELECT raw_id FROM raw_customers")
    }
    assert sum(master.record_count for master in masters) == len(raw_ids)
    assert len({master.entity_id for master in masters} & raw_ids) == len(masters)


def test_entity_ids_are_consistent_with_master_records(spark, awkward_data):
    raw_ids_by_entity = defaultdict(list)
    for raw_id, entity_id in rows(queries.customer_entity_ids(spark, awkward_data)):
        raw_ids_by_entity[entity_id].append(raw_id)
    masters = queries.resolve_customer_entities(spark, awkward_data)
    expected = [(min(raw_ids), len(raw_ids)) for raw_ids in raw_ids_by_entity.values()]
    assert_same_rows(rows(masters, "entity_id", "record_count"), expected)


def test_master_record_uses_most_frequent_name_and_latest_valid_contacts(spark):
    def make_record(raw_id, day, **overrides):
        defaults = {
            "first_name": "Nazlı",
            "last_name": "Güneş",
            "email": "n@example.com",
        }
        return record(
            raw_id, **defaults | {"created_at": datetime(2024, 1, day)} | overrides
        )

    unrelated_row = record(
        9,
        first_name="Okan",
        email="other@test.org",
        phone=None,
        birth_date="1955-11-30",
    )
    raw_rows = [
        make_record(1, 1),
        make_record(2, 2, city="Van"),
        make_record(3, 3, first_name="Nazlıı", phone="12", city=" "),
        unrelated_row,
    ]
    resolved = entities.resolve_entities(
        stage(create_raw_df(spark, raw_rows)), create_df(spark, REVIEWED_PAIRS, [])
    )
    merged, singleton = rows(resolved.orderBy("entity_id"))
    assert merged[:6] == (
        1,
        "Nazlı",
        "Güneş",
        "n@example.com",
        "05000000002",
        date(1990, 1, 2),
    )
    assert merged[6:] == ("Van", 3, datetime(2024, 1, 1), datetime(2024, 1, 3))
    assert (singleton[0], singleton[7]) == (9, 1)
