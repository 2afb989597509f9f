"""Track the provenance of output folders, so that a job is not resumed with different inputs or options."""

import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, substring_index, xxhash64

from corater.sources.folders import read_small_file, write_small_file

Provenance = dict[str, str | bool]

# Spark's readers ignore file names that start with an underscore.
_PROVENANCE_FILE = "_ORIGIN"


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Hash the names, sizes and modification times of the files at `path` without reading their contents.

    Return None if the path does not exist.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    digest = bit_xor(
        xxhash64(substring_index("path", "/", -1), "length", "modificationTime")
    )
    n_files, n_bytes, digest = files.agg(count("*"), F.sum("length"), digest).first()
    return f"{n_files} files, {n_bytes or 0} bytes, digest {digest or 0}"


def write_provenance(spark: SparkSession, folder: str, provenance: Provenance) -> None:
    """Write the provenance inside the folder, so it has the same lifetime as the data files."""
    write_small_file(spark, f"{folder}/{_PROVENANCE_FILE}", json.dumps(provenance))


def read_provenance(spark: SparkSession, folder: str) -> Provenance:
    """Return the provenance saved by `write_provenance`, or an empty dict if there is none."""
    return json.loads(read_small_file(spark, f"{folder}/{_PROVENANCE_FILE}") or "{}")


def validate_provenance(spark: SparkSession, folder: str, expected: Provenance) -> None:
    """Raise `ValueError` if the stored provenance differs from `expected` on any key present in both."""
    for key, recorded in read_provenance(spark, folder).items():
        if expected.get(key, recorded) != recorded:
            raise ValueError(
                f"{folder} was made with {key} {recorded!r}, not {expected[key]!r}; take a new folder."
            )
