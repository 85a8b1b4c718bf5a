"""Small edge-case tables covering ties, nulls, duplicates, malformed text and extreme IDs.

All names, emails and phone numbers are synthetic, and much of the text is deliberately
corrupted. Values are sampled from short lists so that collisions and boundary cases are common.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tidyvault.plans.runlog.steps import LOAD_STEPS
from tidyvault.sources import schemas

SOURCE_TABLE_SPECS = (
    schemas.RAW_CUSTOMERS,
    schemas.CUSTOMER_BATCHES,
    schemas.CLEAN_CUSTOMERS,
    schemas.CUSTOMER_STATES,
    schemas.CITY_SPELLINGS,
    schemas.REVIEWED_PAIRS,
    schemas.ETL_LOG,
    schemas.BACKUP_LOG,
    schemas.BACKUP_EVENTS,
    schemas.BACKUP_ALERTS,
    schemas.BACKUP_CATALOG,
)

BLANKS = [None, "", " ", "   "]
FIRST_NAMES = [
    "Ece",
    "Efe",
    " Eda ",
    "EDA",
    "Işıl",
    "ISIL",
    "İlk",
    "Ilk",
    "Ec",
    "Ece🙂",
    "\t",
]
LAST_NAMES = [
    "Er",
    "Erk",
    "Çam",
    "CAM",
    "Unknown",
    " Unknown ",
    "unknown",
    "E r",
    "🙂" * 50,
]
EDGE_CASE_EMAILS = [
    "a@.c",
    "a b@@c..",
    "@b.c",
    "a@b.",
    "a@b.c\n",
    "a\n@b.c",
    "@@@.@",
    "a.b@c",
    "🙂@🙂.🙂",
]
EDGE_CASE_PHONES = [
    "(-.)",
    "12345",
    "+905000000001",
    "0500000001",
    "15000000001",
    "5000000001\n",
    "\t5000000001",
    "٥٠٠٠٠٠٠٠٠١",
    "0500/000001",
    "5000000001\u00a0",
    "1" * 20,
    "00000000000",
]
VALID_DATES = [
    "1990-12-31",
    " 1990-12-31 ",
    "31.12.1990",
    "31/12/1990",
    "1990/12/31",
    "19901231",
    "12/31/1990",
    "dEC 31 1990",
    "1990-12-31 23:59:59",
    "1990-12-31 0:0:0",
    "5/6/1977",
    "1977-6-5",
    "2000-02-29",
    "0001-01-01",
    "9999-12-31",
    "1582-10-10",
    "May 5 0987",
]
INVALID_DATES = [
    "1900-02-29",
    "0000-01-01",
    "1990-13-01",
    "31.04.1990",
    "1.1.90",
    "1990-12-31 24:00:00",
    "1990-12-31 10:60:00",
    "1990-12-31 10:00",
    "1990-12-31T10:00:00",
    "1990-12-31\n",
    "1990-012-31",
    "December 31 1990",
    "Dec  31 1990",
    "١٩٩٠-١٢-٣١",
    "+1990-12-31",
    "199012310",
    "13/13/1990",
]
CITIES = [
    "ankara",
    " ANKARA ",
    "ıstanbul",
    "İZMIR",
    "mersİn",
    "Trabzon",
    " trabzon",
    "Trabzn",
    "Bursa\t",
    "İzmir",
    "Ank.",
    "Ka.",
    "Kars",
    "Kar",
    "Van",
    "V",
    "Konyaa",
    "x" * 50,
]
CITY_ALIAS_ROWS = [
    ("ANKARA", "Ankara"),
    ("Ank. ", "Ankara"),
    ("ank.", "Ankara"),
    ("Ka.", "Kars"),
    ("KA.", "Kaş"),
    ("istanbul", "İstanbul"),
    ("Trabzon", "Trabzon"),
    ("Trabzon", "Trabzon"),
    (" ", "Van"),
    ("Kny", "Konya"),
    ("Kny.", "KONYA"),
]
DATABASES = ["customer_hub"] * 4 + ["Customer_Hub", "customer_hub ", "arşiv", "𝒳", "￮"]
MESSAGES = [
    None,
    "",
    "disk 12 full",
    "no 'a1' or 'b'' 7\nat line 3",
    "'\n'",
    "🙂" * 500,
    "٣ left",
]
TIMESTAMPS = [
    datetime(2024, 2, 1),
    datetime(2024, 2, 26),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 15, 12),
    datetime(2024, 3, 31),
    datetime(2024, 4, 1),
]
OFFSETS = [
    0,
    0,
    0,
    1e-6,
    -1e-6,
    5,
    5.000001,
    1800,
    3600,
    3600.000001,
    -3600,
    86400,
    -172800,
]


def write_tables(data_dir, rows_by_table):
    """Write every source table, empty if it has no rows given, and return the directory path."""
    for spec in SOURCE_TABLE_SPECS:
        write_rows(
            Path(data_dir) / f"{spec.name}.parquet",
            spec,
            rows_by_table.get(spec.name, []),
        )
    return str(data_dir)


def write_rows(path, spec, rows):
    """Write tuples to a single Parquet file, filling missing trailing columns with nulls."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(spec.columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), path)


class EdgeCaseRowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self):
        raw_rows = self.raw_customers()
        log_rows = self.backup_log()
        return {
            "raw_customers": raw_rows,
            "customer_batches": self.customer_batches(),
            "clean_customers": self.clean_customers(),
            "customer_states": self.customer_states(),
            "city_spellings": CITY_ALIAS_ROWS,
            "reviewed_pairs": self.reviewed_pairs([row[0] for row in raw_rows]),
            "etl_log": self.etl_log(),
            "backup_log": log_rows,
            "backup_events": self.backup_events(log_rows),
            "backup_alerts": self.backup_alerts(log_rows),
            "backup_catalog": self.backup_catalog(log_rows),
        }

    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def ids(self, count):
        """Return unique, unordered IDs with gaps, from negative to beyond double precision."""
        base_ids = self.random.sample(range(3 * count), count)
        return [base_id + self.pick([-5_000, 1, 2**62]) for base_id in base_ids]

    def time(self):
        return self.later(self.pick(TIMESTAMPS))

    def later(self, timestamp):
        return timestamp and timestamp + timedelta(seconds=self.pick(OFFSETS))

    def shuffled(self, rows):
        return self.random.sample(rows, len(rows))

    def fields(self):
        email = self.pick(["i{}@a.test", " İ{}@A.TEST", "I{}@a.test "])
        email = email.format(self.mostly(self.random.randrange(700), [0], 0.3))
        phone = self.pick(["5000000{:03}", "(0500) 000-0.{:03}"]).format(
            self.random.randrange(700)
        )
        birth_date = self.mostly(
            self.pick(VALID_DATES), [f"{d}.1.1980" for d in range(1, 29)], 0.3
        )
        return (
            self.mostly(self.pick(FIRST_NAMES), BLANKS, 0.05),
            self.mostly(self.pick(LAST_NAMES), BLANKS),
            self.mostly(email, EDGE_CASE_EMAILS + BLANKS),
            self.mostly(phone, EDGE_CASE_PHONES + BLANKS),
            self.mostly(birth_date, INVALID_DATES + BLANKS),
            self.pick(CITIES + BLANKS),
        )

    def raw_customers(self):
        return [
            (n, *self.fields(), self.mostly(self.time(), [None])) for n in self.ids(700)
        ]

    def customer_batches(self):
        rows = [
            (batch_id, row_no, *self.fields(), self.mostly(self.time(), [None]))
            for batch_id in self.ids(14)
            for row_no in self.ids(self.pick([1, 2, 12, 60]))
        ]
        rows += [
            (
                70,
                1,
                "x" * 51,
                "Er",
                "wide@a.test",
                "5000000001",
                "1990-12-31",
                None,
                None,
            ),
            (70, 2, "Ece", "Er", "fits@a.test", "5000000001", "1990-12-31", None, None),
            (71, 1, "🙂" * 50, "Er", "two@a.test", "1" * 21, "1990-12-31", None, None),
        ]
        return self.shuffled(rows + self.random.choices(rows, k=40))

    def clean_customers(self):
        emails = [f"i{n}@a.test" for n in range(150)] + [
            "I1@a.test",
            " i2@a.test",
            "",
            "x",
        ]
        return [
            (
                customer_id,
                self.mostly("Ece", ["", " Eda "]),
                self.mostly("Er", ["", "Unknown"]),
                email,
                self.mostly("05000000001", ["", "5000000001", "0500 1", "x"]),
                self.mostly(date(1990, 12, 31), [None]),
                self.pick(["Ankara", "ankara", None, "", " "]),
                7,
                self.mostly(self.time(), [None]),
            )
            for customer_id, email in zip(self.ids(len(emails)), emails)
        ]

    def customer_states(self):
        def make_row(customer_id):
            return (
                customer_id,
                *self.mostly(
                    ("a", None),
                    [(None, "a"), ("A", None), ("a ", None), ("a", "")],
                    0.3,
                ),
                None,
                self.mostly(None, ["1"]),
                self.mostly(None, [date(1, 1, 1), date(1990, 1, 1)]),
                self.mostly(None, [""]),
            )

        ids = [*range(70), *[None] * 10]
        rows = [
            (self.pick([1, 1, 2, 2, 3, 3, 4]), *make_row(self.pick(ids)))
            for _ in range(350)
        ]
        return rows + [(state_no,) for state_no in (1, 1, 1, 2, 3, 3, 3, 3)]

    def reviewed_pairs(self, raw_ids):
        raw_ids = [*raw_ids[:60], 10**15]
        queued_times = [datetime(2024, 4, 14), datetime(2024, 4, 15)]
        return [
            (
                n,
                self.pick(raw_ids),
                self.pick(raw_ids),
                self.pick([True, False, None]),
                self.pick(queued_times),
            )
            for n in self.ids(120)
        ]

    def etl_log(self):
        steps = ["INSERT_AUDIT", "END"]
        for _ in range(70):
            run_steps = list(LOAD_STEPS)
            for _ in range(self.pick([0, 0, 0, 1, 2])):
                i = self.random.randrange(len(run_steps))
                replacement = self.pick(
                    [[], [None], ["ERROR"], ["END"], ["end"], [run_steps[i]] * 2]
                )
                run_steps[i : i + 1] = replacement
            steps += run_steps + self.mostly(
                [], [["INSERT_AUDIT"], ["ERROR"], [None]], 0.3
            )
        return self.shuffled(
            [
                (
                    n,
                    step,
                    self.pick([None, f"note {n}"]),
                    self.mostly(1, [0, None]),
                    self.mostly(self.time(), [None]),
                )
                for n, step in zip(sorted(self.ids(len(steps))), steps)
            ]
        )

    def attempt(self, log_id, status):
        backup_type = self.mostly(
            self.pick(["FULL", "DIFFERENTIAL"]), ["TEST", "full", "LOG"]
        )
        path = self.pick(["/a/x.bak", "b\\x.bak", ""])
        return (
            log_id,
            self.pick(DATABASES),
            backup_type,
            path,
            status,
            self.pick(MESSAGES),
        )

    def backup_log(self):
        rows = []
        for log_id in self.ids(260):
            status = self.mostly(
                self.pick(["SUCCEEDED", "FAILED"]),
                ["STARTED", "STARTED", "failed"],
                0.3,
            )
            start = self.time()
            rows.append(
                (
                    *self.attempt(log_id, status),
                    start,
                    self.mostly(self.later(start), [None]),
                )
            )
        return [
            *rows,
            (10**6, "tested", "TEST", "", "FAILED", None, datetime(2024, 5, 1), None),
        ]

    def backup_events(self, log_rows):
        statuses = ["STARTED", "SUCCEEDED", "FAILED", "started"]
        rows = []
        for log_id in [row[0] for row in log_rows[:90]] + list(range(2_000, 2_090)):
            start = self.time()
            rows += [
                (
                    *self.attempt(log_id, status),
                    start if status == "STARTED" else self.later(start),
                )
                for status, probability in zip(statuses, (0.8, 0.5, 0.4, 0.1))
                if self.random.random() < probability
            ]
        return self.shuffled(rows + self.random.choices(rows, k=80))

    def backup_alerts(self, log_rows):
        log_ids = [row[0] for row in log_rows[:120]] + [None, None, 2_001, 2_002, 10**9]
        return [
            (n, self.pick(log_ids), "any", "BACKUP_ERROR", "text", self.time(), status)
            for n in self.ids(110)
            for status in [self.mostly("ACTIVE", ["CLOSED", "active", "ACTIVE "], 0.3)]
        ]

    def backup_catalog(self, log_rows):
        rows = []
        for catalog_id in self.ids(400):
            log_id, database, backup_type, *_, start, finish = self.pick(log_rows)
            type_code = {"DIFFERENTIAL": "I", "LOG": "L"}.get(backup_type, "D")
            rows.append(
                (
                    catalog_id,
                    self.mostly(database, [None, "rare", *DATABASES]),
                    self.mostly(type_code, ["L", "L", "L", "I", "d", "F", None], 0.4),
                    self.mostly(start, [None]),
                    self.later(finish),
                    self.pick([None, 0, 1, 2, 3, 4, 5, 2**62 + 1, 2**63 - 1]),
                    self.mostly(log_id, [None, 10**9]),
                )
            )
        return rows
