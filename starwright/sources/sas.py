"""Reader for SAS binary datasets (`.sas7bdat`)."""

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.runtime import filesystem

_ROWS_PER_CHUNK = 50_000


def read_sas(
    spark: SparkSession, folder: str, schema: str, encoding: str | None = None
) -> DataFrame:
    """Read all SAS files in a folder into one DataFrame.

    Columns are matched by name, case-insensitively. Missing columns are null and extra ones are
    ignored, since schemas often drift between monthly files. The format is not splittable, so each
    file is read by one task, in chunks, without loading the whole file into memory.

    Numbers are read as doubles, missing values as null and dates as raw SAS numbers. Text is
    decoded with `encoding`, falling back to the encoding in the file header and then to Latin-1.
    """
    files = filesystem.glob_paths(spark, f"{folder}/*.sas7bdat")
    if not files:
        raise FileNotFoundError(f"There are no .sas7bdat files in {folder}")
    output_schema = StructType.fromDDL(schema)
    columns = output_schema.names

    def read_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_index in batch["id"]:
                yield from _read_file(files[file_index], columns, encoding)

    return spark.range(0, len(files), numPartitions=len(files)).mapInPandas(
        read_partition, output_schema
    )


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, as Python tasks cannot call Hadoop."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?:(\w+):(//[^/]*)?)?(.*)", path, re.S
    ).groups()
    if scheme in (None, "file"):
        return pyarrow.fs.LocalFileSystem(), fs_path
    arrow_scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    fs, base_path = pyarrow.fs.FileSystem.from_uri(
        f"{arrow_scheme}:{authority or '//'}/"
    )
    return fs, base_path.rstrip("/") + fs_path


def _read_file(
    path: str, columns: list[str], encoding: str | None
) -> Iterator[pd.DataFrame]:
    fs, fs_path = resolve_arrow_path(path)
    with fs.open_input_file(fs_path) as stream:
        if encoding is None:
            header_encoding = SAS7BDATReader(stream).inferred_encoding
            encoding = (
                "latin-1" if header_encoding.startswith("unknown") else header_encoding
            )
        options = {
            "convert_dates": False,
            "encoding": encoding,
            "chunksize": _ROWS_PER_CHUNK,
        }
        for chunk in SAS7BDATReader(stream, **options):
            pdf = chunk.rename(columns=str.lower)
            yield pd.DataFrame(
                {name: pdf.get(name.lower()) for name in columns}, pdf.index
            )
