"""Input file readers shared by the jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronlens import filesystem
from patronlens.sources.csv_files import Dialect, read_interactions
from patronlens.sources.json_lines import read_json_lines
from patronlens.sources.stored import VersionedFolder


def get_rejects_path(output_path: str, input_name: str) -> str:
    """Return the path where invalid lines from the named input are quarantined."""
    return f"{output_path.rstrip('/')}.rejects/{input_name}"


@dataclass(frozen=True)
class JobInputs:
    """Input readers for a job that writes to ``output_path``. Fails before reading if that path already exists."""

    spark: SparkSession
    output_path: str
    strict: bool = False
    dialect: Dialect = "plain"

    def __post_init__(self) -> None:
        filesystem.require_paths_absent(self.spark, self.output_path)

    def json(self, input_name: str, path: str, schema: StructType) -> DataFrame:
        """Read the valid records from JSON-lines files."""
        return read_json_lines(
            self.spark,
            path,
            schema,
            get_rejects_path(self.output_path, input_name),
            self.strict,
        )

    def csv(
        self, input_name: str, path: str, rated: bool = False, numbered: bool = False
    ) -> DataFrame:
        """Read the valid rows from CSV files with headers, using the latest published version if ``path`` has one."""
        return read_interactions(
            self.spark,
            next(
                (
                    version.path
                    for version in VersionedFolder(self.spark, path).versions()
                ),
                path,
            ),
            rated=rated,
            numbered=numbered,
            dialect=self.dialect,
            rejects_path=get_rejects_path(self.output_path, input_name),
            strict=self.strict,
        )
