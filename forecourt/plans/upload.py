"""Ingest staged files into Bronze."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from forecourt.functions.rules import is_uploadable
from forecourt.schemas import COUNT, STAGED_FILES
from forecourt.sources.bronze import BronzeStore
from forecourt.sources.raw_files import read_files
from forecourt.sources.storage import Location

log = logging.getLogger(__name__)


def land_bronze(spark: SparkSession, staging: str, store: BronzeStore) -> int:
    """Upload staged JSON files unchanged, overwriting by file name; return the upload count.

    ``staging`` is either a compacted table of numbered runs or a folder of individual files, which
    are treated as the next run. Both it and the store must exist. Rerun the job if interrupted.
    """
    Location(spark, staging).require("staging folder")
    store.require(spark)
    staged = read_files(spark, staging, STAGED_FILES)
    if staged.filter(is_uploadable()).isEmpty():
        log.warning("No JSON file is staged at %s; Bronze stays as it is.", staging)
        return 0
    if "upload_run" not in staged.columns:
        staged = staged.withColumn(
            "upload_run", lit(store.next_upload_run(spark)).cast(COUNT)
        )
    uploaded_count = store.upload(staged)
    log.info("Uploaded %d files to %s.", uploaded_count, store.root)
    return uploaded_count
