"""Test helpers for inspecting the shuffles a job would perform on large tables."""

from tidyvault.sources.parquet import write_measured


def create_shuffle_session(spark):
    """Create a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""
    df.collect()
    return sum(
        e.metrics().apply("shuffleRecordsWritten").value()
        for e in find_plan_operators(df, "Exchange")
    )


def get_shuffled_columns(df):
    return {
        name
        for e in find_plan_operators(df, "Exchange")
        for name in e.schema().fieldNames()
    }


def find_plan_operators(df, name):
    """Yield the physical plan operators with the given node name."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        children = node.children()
        stack += [children.apply(n) for n in range(children.size())]
        if node.nodeName() == name:
            yield node


def capture_writes(monkeypatch, module):
    """Patch ``module.write_measured`` and return a list that collects the DataFrames it writes."""
    written_dfs = []

    def capture_write(df, *args, **kwargs):
        written_dfs.append(df)
        return write_measured(df, *args, **kwargs)

    monkeypatch.setattr(module, "write_measured", capture_write)
    return written_dfs
