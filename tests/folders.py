"""Decorator for running a check against every test dataset."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial


def run_on_all_datasets(check):
    """Wrap ``check(spark, data_dir)`` as a test over the sample, edge-case and empty datasets.

    The three checks run concurrently, since jobs this small spend most of their time waiting.
    """

    def test(spark, sample_data, awkward_data, empty_data):
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(partial(check, spark), (sample_data, awkward_data, empty_data))
            )

    return test
