"""Read all Parquet files in a container into one DataFrame, even if their schemas differ."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from itertools import chain, groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.operators.cleaning import conform_to_schema
from forecourt.operators.layouts import union_parts
from forecourt.schemas import SILVER
from forecourt.sources.layers import create_empty_layer, require_layer
from forecourt.sources.storage import Location, is_hidden, is_working_folder
from forecourt.workspace import new_workspace_path

log = logging.getLogger(__name__)

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}


def read_parquet_tree(
    spark: SparkSession, roots: str | Sequence[str], empty_schema: StructType
) -> DataFrame:
    """Recursively read all ``.parquet`` files under the roots and union them by column name.

    Other files are ignored, as are the temporary and history directories of Spark and this library.
    Returns an empty DataFrame with ``empty_schema`` if there are no files. Access errors and
    unreadable files fail the read.
    """
    dfs = []
    for root in [roots] if isinstance(roots, str) else roots:
        if Location(spark, root).exists():
            for path in (root, *_resolve_hidden_paths(spark, Location(spark, root))):
                dfs += _read_by_layout(spark, [path])
        else:
            log.warning("Container %s does not exist and counts as empty.", root)
    return union_parts(dfs) if dfs else create_empty_layer(spark, empty_schema)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read a Silver layer, which must exist, and cast its stored types to the current schema."""
    require_layer(spark, path)
    if Location(spark, path).find("*=*"):
        # Partition discovery only works without recursive file lookup.
        return conform_to_schema(spark.read.parquet(path, mergeSchema=True), SILVER)
    return conform_to_schema(read_parquet_tree(spark, path, SILVER), SILVER)


def _resolve_hidden_paths(spark: SparkSession, directory: Location) -> Iterator[str]:
    """Yield readable paths for the hidden files and subdirectories that Spark would skip.

    Spark reads a hidden directory if it is passed as a root. Hidden files need a non-hidden copy.
    """
    for file in directory.find("[_.]*.parquet"):
        if is_hidden(file.rsplit("/", 1)[1]) and Location(spark, file).is_file():
            visible_copy = Location(
                spark, f"{new_workspace_path(spark, 'hidden')}.parquet"
            )
            Location(spark, file).copy_to(visible_copy)
            yield visible_copy.uri
    for name in directory.subfolders():
        if not is_working_folder(name):
            yield from [directory.child(name).uri] if is_hidden(name) else []
            yield from _resolve_hidden_paths(spark, directory.child(name))


def _read_by_layout(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """Read the paths recursively in one scan, or in several if their schemas conflict.

    Paths are bisected until the schemas within each group can be merged. A directory is only
    expanded if its own files conflict.
    """
    try:
        return [
            spark.read.options(mergeSchema="true", **_RECURSIVE_READ_OPTIONS).parquet(
                *paths
            )
        ]
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    while len(paths) == 1:
        children = Location(spark, paths[0]).find("*")
        paths = [path for path in children if not is_hidden(path.rsplit("/", 1)[1])]
    return [
        df
        for path_group in _bisect_paths(paths)
        for df in _read_by_layout(spark, path_group)
    ]


def _bisect_paths(paths: list[str]) -> tuple[list[str], list[str]]:
    """Split the paths in two, preferably between write jobs, where schemas most likely differ."""
    for key_func in (_get_write_job_id, str):
        groups = [
            list(group)
            for _, group in groupby(sorted(paths, key=key_func), key=key_func)
        ]
        if len(groups) > 1:
            middle = len(groups) // 2
            return list(chain(*groups[:middle])), list(chain(*groups[middle:]))
    raise ValueError("The schema of a Parquet file conflicts with itself.")


def _get_write_job_id(file: str) -> str:
    """Strip the task and file numbers to get an ID shared by all files from one Spark job."""
    return re.sub(r"part-\d+|c\d{3}(?=\.)", "", file)
