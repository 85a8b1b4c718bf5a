"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

SYLLABLES = ("ka", "lo", "mi", "ren", "tus", "va", "ne", "dor", "pi", "sel")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "Two Words",
    "a a a a",
    "İSTANBUL ÉCOLE straße 中文 😀😀 no break em\x1cfs\x85nel\x00nul",
    "same line\nsame line\r\nsame line\n \n \n\nsame line",
    "<|endoftext|> it's 12,5% & more",
    "x" * 30_000,
]

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "key",
    "size",
    "rank",
    "copies",
    "digest",
    "fingerprint",
    "spans",
    "a.b",
    "kept",
)


def generate_text(seed, n_words, syllables=SYLLABLES):
    """Generate sentences of random words, three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[n : n + 10]).capitalize() + "." for n in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 3]) for n in range(0, len(sentences), 3)
    )


def table(rows, schema=DOCUMENTS_SCHEMA):
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame from tuples, with ``CONFLICTING_COLUMNS`` appended."""
    arrow_table = table(rows, schema)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.repeat("extra", len(arrow_table))
        )
    return spark.createDataFrame(arrow_table)


def write_data_dir(data_dir, **tables):
    """Write Parquet tables in the layout the queries expect and return the directory path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def stored(data_dir, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
