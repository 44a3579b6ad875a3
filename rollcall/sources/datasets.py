"""Input tables for the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.layouts import Layout
from rollcall.sources.files import file_reader, repartition_single_file
from rollcall.sources.folders import Folder
from rollcall.sources.stores import FolderTable


def locate_table(spark: SparkSession, data_dir: str, layout: Layout) -> Folder:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return Folder(spark, data_dir) / f"{layout.name}.parquet"


def read_table(
    source: Folder, layout: Layout, file_format: str = "parquet"
) -> DataFrame:
    """Read a job's output table, falling back to plain files with the given layout."""
    table = FolderTable.open(source)
    if table is not None:
        return table.read()
    df = file_reader(source.spark, layout.ddl, file_format).load(source.path)
    return df.selectExpr(*layout.columns)


def read_job_table(path: Folder) -> DataFrame:
    """Read the current snapshot of a job's output table."""
    return _open_job_table(path).read()


def superseded_segments(path: Folder) -> list[str]:
    """Return the paths of segments that were superseded by later writes and are safe to delete."""
    return _open_job_table(path).superseded()


def _open_job_table(path: Folder) -> FolderTable:
    table = FolderTable.open(path)
    if table is None:
        raise FileNotFoundError(f"no job has written a table to {path.path}")
    return table


def load(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Load a table from ``data_dir``."""
    return read_table(locate_table(spark, data_dir, layout), layout)


def load_repartitioned(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Load a table, repartitioning a single file so JSON parsing or writing can use all cores."""
    return repartition_single_file(
        load(spark, data_dir, layout), locate_table(spark, data_dir, layout)
    )
