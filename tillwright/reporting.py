"""Operational logging for jobs. All output goes to the ``tillwright`` logger."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("tillwright")


def log_report(title: str, df: DataFrame) -> None:
    """Collect and log a report. Use only for results of bounded size, such as a top-ten list."""
    lines = [" | ".join(map(str, row)) for row in df.collect()]
    if lines:
        log.info("%s\n%s\n%s", title, " | ".join(df.columns), "\n".join(lines))
