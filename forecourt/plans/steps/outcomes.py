"""Process multiple tables in one run, isolating failures so that one failed step does not stop the others."""

import logging
from collections.abc import Callable, Hashable, Mapping
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from forecourt.runtime import run_in_parallel

log = logging.getLogger(__name__)

SUCCESS, FAILED = "success", "failed"

Metrics = dict[str, Any]


class DataQualityError(ValueError):
    """Raised when a job's output table fails validation."""


def run_steps(
    spark: SparkSession, steps: Mapping[Hashable, Callable[[], Metrics]]
) -> dict[Hashable, Metrics]:
    """Run all steps in parallel and return each step's ``status`` with either its metrics or its ``error``."""
    results = run_in_parallel(
        spark, *(partial(_try_step, name, step) for name, step in steps.items())
    )
    return dict(zip(steps, results, strict=True))


def _try_step(name: Hashable, step: Callable[[], Metrics]) -> Metrics:
    try:
        return {"status": SUCCESS, **step()}
    except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
        log.warning("%s failed: %s", name, error)
        return {"status": FAILED, "error": str(error)}
