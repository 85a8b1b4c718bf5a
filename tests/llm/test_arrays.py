import random
from itertools import accumulate

from pyspark.sql import functions as F

from tidyvault.llm.arrays import merge_spans, running


def test_running_sum_and_max_match_accumulate_across_array_lengths(spark):
    rng = random.Random(1)
    arrays = [[rng.randint(-9, 9) for _ in range(size)] for size in range(35)]
    values = F.col("values")
    df = spark.createDataFrame([(x,) for x in arrays], "values array<long>")
    result = df.select(values, running(values), running(values, F.greatest))
    for inputs, sums, maxima in result.collect():
        assert (sums, maxima) == (
            list(accumulate(inputs)),
            list(accumulate(inputs, max)),
        )


def test_merges_overlapping_but_not_adjacent_spans(spark):
    cases = {
        (): [],
        ((3, 4),): [(3, 4)],
        ((5, 9), (0, 5)): [(0, 5), (5, 9)],
        ((0, 20), (1, 2), (4, 6), (19, 22), (30, 31), (30, 31)): [(0, 22), (30, 31)],
    }
    df = spark.createDataFrame(
        [(list(c),) for c in cases], "s array<struct<start: int, end: int>>"
    )
    merged = [
        [tuple(span) for span in row[0]]
        for row in df.select(merge_spans(df.s)).collect()
    ]
    assert merged == list(cases.values())
