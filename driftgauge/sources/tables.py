"""Read and write the landing tables.

A drop area's raw text is stored as five Parquet tables in one directory, along with its settings.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgauge.config import DEFAULT_SETTINGS, InputSettings, SheetLayout
from driftgauge.errors import InputError
from driftgauge.functions.names import is_sensor_file_name
from driftgauge.sources.inputs import AuxiliaryPlot, Inputs
from driftgauge.storage.filesystem import FileSystem, escape_glob

SENSOR_FOLDER = "sensor_csvs/"
SETTINGS_FILE = "settings.json"

FILES_SCHEMA = "file_id long, file_path string, header_text string"
LINES_SCHEMA = "file_id long, line_no long, line_text string, received_at timestamp"
AUXILIARY_LINES_SCHEMA = "line_no long, line_text string"
AUXILIARY_DEPTHS_SCHEMA = "obs_date date, depth_in double"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a landing table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def build_sheet_schema(layout: SheetLayout) -> str:
    """Build a DDL schema for the sheet columns in use, all typed as strings."""
    return ", ".join(f"c{position} string" for position in range(layout.n_columns))


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(table_path(data_dir, table)))


def read_settings(spark: SparkSession, data_dir: str) -> InputSettings:
    """Read the settings stored with the landing tables, falling back to the defaults if there are none."""
    fs = FileSystem(spark)
    path = f"{data_dir}/{SETTINGS_FILE}"
    return (
        InputSettings.from_json(fs.read_json(path))
        if fs.exists(path)
        else DEFAULT_SETTINGS
    )


def _relative_file_path() -> Column:
    return F.substr("file_path", F.lit(len(SENSOR_FOLDER) + 1))


def _is_sensor_file() -> Column:
    return F.col("file_path").startswith(SENSOR_FOLDER) & is_sensor_file_name(
        _relative_file_path()
    )


def read_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered file listing of the drop area, including `file_path`."""
    return _read(spark, data_dir, "sensor_files", FILES_SCHEMA)


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing of sensor files, excluding subdirectories, hidden files and backups."""
    files = read_file_listing(spark, data_dir).where(_is_sensor_file())
    return files.select(
        "file_id", _relative_file_path().alias("source_file"), "header_text"
    )


def read_ignored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `file_id` of each file excluded by `read_files`."""
    return (
        read_file_listing(spark, data_dir).where(~_is_sensor_file()).select("file_id")
    )


def _repartition_to_cores(lines: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition the lines if the source table has fewer partitions than the cluster has cores.

    Parsing a line costs far more than shuffling it. Lines are shuffled in contiguous blocks, so a day's
    samples stay co-located for partial aggregation. Larger tables are parsed without a shuffle.
    """
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    if source_df.rdd.getNumPartitions() >= n_cores:
        return lines
    return lines.repartition(n_cores, "file_id", F.shiftright("line_no", 10))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of all files."""
    lines = _read(spark, data_dir, "sensor_lines", LINES_SCHEMA)
    return _repartition_to_cores(lines, lines)


def stream_lines(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read the raw lines as a stream that picks up new Parquet files added to the table."""
    path = table_path(data_dir, "sensor_lines")
    # The file stream source requires a directory or a glob, so use a glob for a single-file table.
    is_dir = FileSystem(spark).is_folder(path)
    source_path = (
        escape_glob(path) if is_dir else f"{escape_glob(path[:-1])}[{path[-1]}]"
    )
    # With the default maxFileAge, Spark would skip files moved in with a modification time over a week old.
    options = {"maxBytesPerTrigger": max_batch_bytes, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(LINES_SCHEMA).options(**options)
    static_df = _read(spark, data_dir, "sensor_lines", LINES_SCHEMA)
    return _repartition_to_cores(reader.parquet(source_path), static_df)


def read_sheet(spark: SparkSession, data_dir: str, layout: SheetLayout) -> DataFrame:
    """Read the rows of the depth sheet."""
    return _read(
        spark, data_dir, "depth_sheet", f"row_no long, {build_sheet_schema(layout)}"
    )


def read_auxiliary(spark: SparkSession, data_dir: str) -> AuxiliaryPlot | None:
    """Read the auxiliary plot, or return `None` if either of its tables is missing."""
    fs = FileSystem(spark)
    if not all(
        fs.exists(table_path(data_dir, table)) for table in ("aux_lines", "aux_depths")
    ):
        return None
    return AuxiliaryPlot(
        lines=_read(spark, data_dir, "aux_lines", AUXILIARY_LINES_SCHEMA),
        depths=_read(spark, data_dir, "aux_depths", AUXILIARY_DEPTHS_SCHEMA),
    )


def read_inputs(
    spark: SparkSession, data_dir: str, settings: InputSettings | None = None
) -> Inputs:
    """Read all landing tables in a directory, using the stored settings unless `settings` is given."""
    settings = settings or read_settings(spark, data_dir)
    return Inputs(
        files=read_files(spark, data_dir),
        lines=read_lines(spark, data_dir),
        sheet=read_sheet(spark, data_dir, settings.sheet_layout),
        auxiliary=read_auxiliary(spark, data_dir),
        settings=settings,
    )


def write_inputs(inputs: Inputs, data_dir: str) -> None:
    """Write the inputs and their settings as new landing tables. Fails rather than overwriting existing ones."""
    fs = FileSystem(inputs.files.sparkSession)
    if fs.exists(table_path(data_dir, "sensor_files")) or fs.exists(
        f"{data_dir}/{SETTINGS_FILE}"
    ):
        raise InputError(f"{data_dir} holds landing tables already")
    fs.create_json(f"{data_dir}/{SETTINGS_FILE}", asdict(inputs.settings))
    file_path = F.concat(F.lit(SENSOR_FOLDER), "source_file").alias("file_path")
    dfs_by_table = {
        "sensor_files": inputs.files.select("file_id", file_path, "header_text"),
        "sensor_lines": inputs.lines,
        "depth_sheet": inputs.sheet,
    }
    if inputs.auxiliary is not None:
        dfs_by_table |= {
            "aux_lines": inputs.auxiliary.lines,
            "aux_depths": inputs.auxiliary.depths,
        }
    for table, df in dfs_by_table.items():
        df.write.parquet(table_path(data_dir, table))
