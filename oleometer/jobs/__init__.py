"""Entry points. Each job is a function `(spark, data_dir, settings=DEFAULT_SETTINGS)` that returns a DataFrame.

Jobs read inputs, call the plans, and write outputs and reports; the business logic is in `oleometer.plans`.
The `sql` directory contains equivalent SQL queries, which the tests use to validate job output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from oleometer.jobs import feeds, ingest, layers, quality, signals, streams, trade
