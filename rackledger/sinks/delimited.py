"""CSV table exports that round-trip without data loss."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rackledger.errors import LoadError
from rackledger.filesystem import CommitLog, Location
from rackledger.operators.columns import stringify_nested

log = logging.getLogger(__name__)

# Escape quotes by doubling them (RFC 4180), and preserve whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files aren't splittable, so limit their size.
ROWS_PER_FILE = 1_000_000


class DelimitedExport:
    """A folder of CSV files with headers. Nulls are written as empty fields and empty strings as ``""``."""

    def __init__(self, location: Location):
        self.location = location
        self._commits = CommitLog(location / "commits")

    def replace(self, df: DataFrame) -> None:
        """Replace the export with ``df``. A failed write leaves the current export intact."""
        df = stringify_nested(df)
        if (
            len(df.columns) == 1
            and not df.toDF("value").filter("value IS NULL").isEmpty()
        ):
            raise LoadError(
                "a null in the only column would be an empty line, which readers skip"
            )
        folder = f"data/{uuid.uuid4().hex}"
        df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
            (self.location / folder).path
        )
        self._commits.append({"folder": folder, "schema": df.schema.jsonValue()})
        log.info("exported to %s", (self.location / folder).path)

    def read(self) -> DataFrame:
        """Read the current export using the schema it was written with."""
        commit = self._commits.last()
        if commit is None:
            raise LoadError(f"no copy is stored at {self.location.path}")
        # Empty fields are read as null regardless of nullValue. A unique sentinel keeps "" from becoming null too.
        reader = self.location.spark.read.options(
            **_CSV_OPTIONS,
            multiLine="true",
            mode="FAILFAST",
            nullValue=uuid.uuid4().hex,
        )
        return reader.schema(StructType.fromJson(commit["schema"])).csv(
            (self.location / commit["folder"]).path
        )
