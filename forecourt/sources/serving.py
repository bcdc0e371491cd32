"""JDBC access to the serving database, which holds a copy of Gold for SQL clients."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.functions.measures import is_finite
from forecourt.schemas import AMOUNT

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.forecourt.serving."
DEFAULT_TABLE = "model_metrics"

# Prevents a large cluster from exceeding the database's connection limit.
MAX_CONNECTIONS = 8
WRITE_ATTEMPTS = 2


class IncompletePublishError(RuntimeError):
    """The serving table's row count does not match the published DataFrame's."""


@dataclass(frozen=True)
class ServingTable:
    """A JDBC URL and table name; ``properties`` holds credentials and other JDBC options."""

    url: str = field(repr=False)
    table: str = DEFAULT_TABLE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> ServingTable | None:
        """Build from the ``spark.forecourt.serving.*`` settings; return None if ``url`` is unset.

        Settings other than ``url`` and ``table`` are JDBC options, e.g. ``user`` or ``password``.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        return cls(settings.pop("url"), settings.pop("table", DEFAULT_TABLE), settings)

    @classmethod
    def in_process(cls, spark: SparkSession) -> ServingTable | None:
        """Return an in-memory Derby table in the driver JVM, for local use without a server.

        Returns None on a cluster, where each executor would write to its own database.
        """
        if spark.sparkContext.master.split("[")[0] != "local":
            return None
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls("jdbc:derby:memory:forecourt;create=true")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table without predicate pushdown, as some databases cannot compare long text."""
        options = {"pushDownPredicate": "false", **self.properties}
        return spark.read.jdbc(self.url, self.table, properties=options)


def publish_jdbc(df: DataFrame, target: ServingTable, best_effort: bool = True) -> bool:
    """Create or replace the serving table with ``df`` and return whether the write succeeded.

    NaN and infinite amounts become null, since many databases cannot store them. With
    ``best_effort``, a failure is logged instead of raised.
    """
    amount_columns = [column.name for column in df.schema if column.dataType == AMOUNT]
    sanitized_df = df.withColumns(
        {name: when(is_finite(name), col(name)) for name in amount_columns}
    )
    try:
        _replace_table(sanitized_df, target)
    except (Py4JJavaError, PySparkException, IncompletePublishError) as error:
        if not best_effort:
            raise
        log.error("Table %s was not published: %s", target.table, error)
        return False
    log.info("Table %s was published.", target.table)
    return True


def _replace_table(df: DataFrame, target: ServingTable) -> None:
    """Overwrite the table and verify its row count, retrying on a mismatch.

    A task that is lost just after committing is rerun and inserts duplicate rows.
    """
    options = {"numPartitions": str(MAX_CONNECTIONS), **target.properties}
    expected_count = df.count()
    for _ in range(WRITE_ATTEMPTS):
        df.write.jdbc(target.url, target.table, mode="overwrite", properties=options)
        actual_count = target.read(df.sparkSession).count()
        if actual_count == expected_count:
            return
    raise IncompletePublishError(
        f"{target.table} holds {actual_count} rows instead of {expected_count}."
    )
