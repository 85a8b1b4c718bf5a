"""Schemas, identity columns, defaults and constraints for all tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidyvault.operators.constraints import Constraints

STRING = StringType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BOOLEAN = BooleanType()


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns. NOT NULL is enforced by ``Constraints``, not Parquet."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Writes may omit the ``identity`` column (auto-generated), ``created_at`` (set to the write
    time) and any column in ``defaults``.
    """

    name: str
    columns: Mapping[str, DataType]
    identity: str | None = None
    constraints: Constraints = field(default_factory=Constraints)
    defaults: Mapping[str, str | None] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return build_schema(self.columns)

    def without_widths(self) -> TableSpec:
        """Return a copy of this spec without string length limits."""
        return replace(self, constraints=replace(self.constraints, widths={}))


# Default database name for backups of the customer tables.
CUSTOMER_DATABASE = "customer_hub"

CUSTOMER_FIELDS = ("first_name", "last_name", "email", "phone", "birth_date", "city")
STRING_FIELDS = dict.fromkeys(CUSTOMER_FIELDS, STRING)
TYPED_FIELDS = STRING_FIELDS | {"birth_date": DATE}

# Maximum string lengths, in code points, for raw and standardized columns.
RAW_WIDTHS = {
    "first_name": 50,
    "last_name": 50,
    "email": 100,
    "phone": 30,
    "birth_date": 30,
    "city": 50,
}
STAGED_WIDTHS = {
    "first_name": 50,
    "last_name": 50,
    "email": 100,
    "phone": 20,
    "city": 50,
}
STEP_DESCRIPTION_WIDTH = 300
BACKUP_MESSAGE_WIDTH = 500

RAW_CUSTOMERS = TableSpec(
    "raw_customers",
    {"raw_id": LONG, **STRING_FIELDS, "created_at": TIMESTAMP_NTZ},
    identity="raw_id",
    constraints=Constraints(
        primary_key=("raw_id",), required=("raw_id",), widths=RAW_WIDTHS
    ),
)

STAGED_CUSTOMERS = TableSpec(
    "staged_customers",
    {
        "staging_id": LONG,
        "raw_id": LONG,
        **TYPED_FIELDS,
        "reject_reason": STRING,
        "phone_prefixed": BOOLEAN,
        "is_new": BOOLEAN,
        "received": build_schema(STRING_FIELDS),
        "created_at": TIMESTAMP_NTZ,
    },
    identity="staging_id",
    constraints=Constraints(
        primary_key=("staging_id",),
        required=("staging_id", "raw_id"),
        widths=STAGED_WIDTHS,
    ),
)

REJECTED_CUSTOMERS = TableSpec(
    "rejected_customers",
    {
        "reject_id": LONG,
        "raw_id": LONG,
        **STRING_FIELDS,
        "reject_reason": STRING,
        "created_at": TIMESTAMP_NTZ,
    },
    constraints=Constraints(
        primary_key=("reject_id",), required=("reject_id", "raw_id", "reject_reason")
    ),
)

CLEAN_CUSTOMERS = TableSpec(
    "clean_customers",
    {
        "customer_id": LONG,
        **TYPED_FIELDS,
        "source_raw_id": LONG,
        "created_at": TIMESTAMP_NTZ,
    },
    identity="customer_id",
    constraints=Constraints(
        primary_key=("customer_id",),
        required=(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "phone",
            "source_raw_id",
        ),
        unique=("email",),
        widths=STAGED_WIDTHS,
    ),
)

ETL_LOG = TableSpec(
    "etl_log",
    {
        "log_id": LONG,
        "step": STRING,
        "description": STRING,
        "row_count": LONG,
        "created_at": TIMESTAMP_NTZ,
    },
    identity="log_id",
    constraints=Constraints(
        primary_key=("log_id",),
        required=("log_id",),
        widths={"step": 100, "description": STEP_DESCRIPTION_WIDTH},
    ),
)

CUSTOMER_BATCHES = TableSpec(
    "customer_batches",
    {"batch_id": LONG, "row_no": LONG, **STRING_FIELDS, "sent_at": TIMESTAMP_NTZ},
    constraints=Constraints(required=("batch_id", "row_no")),
)

REJECTED_BATCHES = TableSpec(
    "refused_batches",
    {"batch_id": LONG, "too_wide_columns": STRING, "created_at": TIMESTAMP_NTZ},
)

CUSTOMER_LINES = TableSpec(
    "customer_lines", {"file_id": LONG, "line_no": LONG, "line_text": STRING}
)

FILE_RECORDS = TableSpec(
    "raw_file_records",
    {
        "file_id": LONG,
        "file_path": STRING,
        **STRING_FIELDS,
        "created_at": TIMESTAMP_NTZ,
    },
)

BAD_LINES = TableSpec(
    "bad_lines",
    {
        "file_id": LONG,
        "file_path": STRING,
        "bad_line": STRING,
        "reason": STRING,
        "created_at": TIMESTAMP_NTZ,
    },
)

INGESTED_FILES = TableSpec(
    "taken_files", {"file_key": STRING, "created_at": TIMESTAMP_NTZ}
)

CUSTOMER_STATES = TableSpec(
    "customer_states", {"state_no": IntegerType(), "customer_id": LONG, **TYPED_FIELDS}
)

CITY_SPELLINGS = TableSpec("city_spellings", {"spelling": STRING, "city": STRING})

REVIEWED_PAIRS = TableSpec(
    "reviewed_pairs",
    {
        "pair_id": LONG,
        "raw_id_a": LONG,
        "raw_id_b": LONG,
        "same_person": BOOLEAN,
        "queued_at": TIMESTAMP_NTZ,
    },
)

_ATTEMPT_COLUMNS = {
    "log_id": LONG,
    "database_name": STRING,
    "backup_type": STRING,
    "path": STRING,
    "status": STRING,
    "message": STRING,
}
_ATTEMPT_CONSTRAINTS = Constraints(
    required=("log_id", "database_name", "backup_type", "path", "status"),
    widths={
        "database_name": 100,
        "backup_type": 50,
        "path": 500,
        "status": 50,
        "message": BACKUP_MESSAGE_WIDTH,
    },
)

BACKUP_LOG = TableSpec(
    "backup_log",
    {**_ATTEMPT_COLUMNS, "started_at": TIMESTAMP_NTZ, "finished_at": TIMESTAMP_NTZ},
    constraints=replace(_ATTEMPT_CONSTRAINTS, primary_key=("log_id",)),
)

BACKUP_EVENTS = TableSpec(
    "backup_events",
    {**_ATTEMPT_COLUMNS, "event_at": TIMESTAMP_NTZ},
    identity="log_id",
    constraints=_ATTEMPT_CONSTRAINTS,
)

BACKUP_ALERTS = TableSpec(
    "backup_alerts",
    {
        "alert_id": LONG,
        "log_id": LONG,
        "database_name": STRING,
        "alert_type": STRING,
        "description": STRING,
        "created_at": TIMESTAMP_NTZ,
        "status": STRING,
    },
    identity="alert_id",
    constraints=Constraints(
        primary_key=("alert_id",),
        required=(
            "alert_id",
            "database_name",
            "alert_type",
            "description",
            "created_at",
            "status",
        ),
        widths={
            "database_name": 100,
            "alert_type": 50,
            "description": BACKUP_MESSAGE_WIDTH,
            "status": 50,
        },
    ),
    defaults={"status": "ACTIVE"},
)

# Alert table maintained by the jobs. Closed alerts reference the backup that closed them.
TRACKED_ALERTS = replace(
    BACKUP_ALERTS,
    columns={**BACKUP_ALERTS.columns, "closed_by_log_id": LONG},
    defaults={**BACKUP_ALERTS.defaults, "closed_by_log_id": None},
)

BACKUP_CATALOG = TableSpec(
    "backup_catalog",
    {
        "catalog_id": LONG,
        "database_name": STRING,
        "type_code": STRING,
        "started_at": TIMESTAMP_NTZ,
        "finished_at": TIMESTAMP_NTZ,
        "size_bytes": LONG,
        "log_id": LONG,
    },
    identity="catalog_id",
)

_TABLE_BACKUP_SCHEMA = build_schema(
    {
        "table_name": STRING,
        "path": STRING,
        "schema_json": STRING,
        "added_rows": LONG,
        "removed_rows": LONG,
    }
)

# Catalog maintained by the backup jobs, extended with the metadata needed for a restore.
BACKUP_MANIFESTS = replace(
    BACKUP_CATALOG,
    columns={
        **BACKUP_CATALOG.columns,
        "base_log_id": LONG,
        "tables": ArrayType(_TABLE_BACKUP_SCHEMA),
    },
)

ERASED_EMAILS = TableSpec(
    "erased_emails",
    {"database_name": STRING, "email_digest": STRING, "created_at": TIMESTAMP_NTZ},
)

ACCEPTED_CUSTOMERS = TableSpec("accepted_customers", {"raw_id": LONG, **TYPED_FIELDS})

QUARANTINED_CUSTOMERS = replace(REJECTED_CUSTOMERS, name="quarantined_customers")

# Stores no rows: its last identity value tracks the highest raw ID seen by the streaming load.
LOAD_HIGH_WATERMARK = TableSpec("load_position", {"raw_id": LONG}, identity="raw_id")

CUSTOMER_VALIDATION_RESULTS = TableSpec(
    "customer_verdicts", {"raw_id": LONG, "email": STRING, "reject_reason": STRING}
)

HOURLY_QUALITY = TableSpec(
    "hourly_quality",
    {
        "hour_start": TIMESTAMP_NTZ,
        "row_count": LONG,
        "invalid_email_count": LONG,
        "invalid_phone_count": LONG,
        "invalid_date_count": LONG,
    },
)

_MONITORED_BACKUP_COLUMNS = {
    "log_id": LONG,
    "database_name": STRING,
    "started_at": TIMESTAMP_NTZ,
    "finished_at": TIMESTAMP_NTZ,
}

RUNNING_BACKUPS = TableSpec("running_backups", _MONITORED_BACKUP_COLUMNS)

STALLED_BACKUPS = TableSpec(
    "stalled_backups", {**_MONITORED_BACKUP_COLUMNS, "stall_type": STRING}
)

STREAM_CLOCK = TableSpec("stream_clock", {"event_at": TIMESTAMP_NTZ})
