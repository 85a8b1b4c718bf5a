"""Helpers for creating and collecting small DataFrames. All customer test data is synthetic."""

from tidyvault.sources.parquet import create_local_df
from tidyvault.sources.schemas import RAW_CUSTOMERS

# Thirteen records covering common data quality issues. Six are valid: 1, 7, 8, 11, 12 and 13.
SEED_ROWS = [
    (1, " Emre ", "Işık", "Emre@example.com", "5000000001", "1985-02-14", " İstanbul "),
    (2, "Şule", None, "sule@example", "50002", "03/04/1987", "Ankara"),
    (3, "Okan", "Tan", None, "05000000003", "1991-13-05", "İzmir"),
    (4, "Nur", "", "nur@example.com", "xyz000004", "1989/10/02", "Bursa"),
    (5, "Cem", "Er", "cem@example.com", "5000000005", "1983-06-18", "Antalya"),
    (6, "Cem", "Er", "CEM@example.com", "05000000005", "1983-06-18", "Antalya"),
    (7, "Ece", "Çam", "ece@example.com", "5000000007", "2001-09-23", "İstanbul"),
    (8, "Efe", "Su", "efe@example.org", "5000000008", "1979-08-04", "Adana"),
    (9, None, "Ay", "ay@example.com", "5000000009", "1986-05-05", "Konya"),
    (10, "Naz", "Gür", "naz@example.com", None, "1984-12-19", "Mersin"),
    (11, "Ozan", "Bal", "ozan@example.com", "(0500) 000 00 11", "1982-03-27", "ankara"),
    (12, "Eda", "Sarı", "eda@example.com", "0500-000-00-12", "1981-01-08", "ANKARA"),
    (13, "Gül", "Öz", "gul@example.com", " 05000000013 ", "2002-07-16", "izmir"),
]


def record(raw_id, **overrides):
    """Build a valid raw customer row with a unique email and phone, then apply ``overrides``."""
    defaults = {
        "raw_id": raw_id,
        "first_name": "Ece",
        "last_name": "Er",
        "email": f"user{raw_id}@example.com",
        "phone": f"05{raw_id:09}",
        "birth_date": "1990-01-02",
        "city": "Bursa",
        "created_at": None,
    }
    return tuple((defaults | overrides).values())


def create_df(spark, spec, data):
    return create_local_df(
        spark, [dict(zip(spec.columns, row)) for row in data], spec.schema
    )


def create_raw_df(spark, data):
    return create_df(spark, RAW_CUSTOMERS, data)


def rows(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def values(df, column):
    return [value for (value,) in rows(df, column)]
