"""Build small test inputs as landing tables or raw CSV files."""

import csv
from dataclasses import dataclass, field
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

N_SHEET_COLUMNS = 19

_FILES_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "file_path": pa.string(), "header_text": pa.string()}
)
_AUXILIARY_LINES_SCHEMA = pa.schema({"line_no": pa.int64(), "line_text": pa.string()})
_LINES_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        *_AUXILIARY_LINES_SCHEMA,
        ("received_at", pa.timestamp("us", "UTC")),
    ]
)
_SHEET_SCHEMA = pa.schema(
    [("row_no", pa.int64()), *((f"c{i}", pa.string()) for i in range(N_SHEET_COLUMNS))]
)
_AUXILIARY_DEPTHS_SCHEMA = pa.schema(
    {"obs_date": pa.date32(), "depth_in": pa.float64()}
)

Line = str | None | tuple[str | None, datetime | None]


def _write_parquet(rows: list[tuple], schema: pa.Schema, path: Path) -> None:
    """Write a Parquet file atomically, reversing the rows to expose any dependency on row order."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, r)) for r in reversed(rows)], schema
        ),
        temp_path,
    )
    temp_path.rename(path)


def append_lines(data_dir: str | Path, rows: list[tuple], part_name: str) -> None:
    """Append a Parquet part file to `sensor_lines` to simulate newly arrived data."""
    _write_parquet(
        rows,
        _LINES_SCHEMA,
        Path(data_dir, "sensor_lines.parquet", f"{part_name}.parquet"),
    )


@dataclass
class DropArea:
    """Test data builder for sensor files, a depth sheet and an auxiliary plot."""

    files: list[tuple] = field(default_factory=list)
    lines: list[tuple] = field(default_factory=list)
    sheet: list[list] = field(default_factory=list)
    auxiliary_lines: list[str | None] = field(default_factory=list)
    auxiliary_depths: list[tuple[date, float]] = field(default_factory=list)

    def add_file(self, name: str, header: str | None, *lines: Line) -> None:
        """Add a sensor file with non-contiguous line numbers. Each line is text or a `(text, received_at)` tuple."""
        file_id = len(self.files) + 1
        self.files.append((file_id, f"sensor_csvs/{name}", header))
        for index, line in enumerate(lines):
            self.lines.append(
                (
                    file_id,
                    3 * index + 2,
                    *(line if isinstance(line, tuple) else (line, None)),
                )
            )

    def add_sheet_row(
        self, site_key: str | None, actual=(), recorded=(), remarks: str | None = None
    ) -> None:
        """Append a row to the depth sheet. The first row added holds the slot dates."""
        row = [None] * N_SHEET_COLUMNS
        row[1], row[2], row[18] = remarks, site_key, remarks
        row[4 : 4 + 2 * len(actual) : 2] = actual
        row[5 : 5 + 2 * len(recorded) : 2] = recorded
        self.sheet.append(row)

    def write_tables(self, output_dir: Path, with_lines: bool = True) -> str:
        """Write the landing tables and return their directory."""
        _write_parquet(self.files, _FILES_SCHEMA, output_dir / "sensor_files.parquet")
        append_lines(output_dir, self.lines if with_lines else [], "first")
        _write_parquet(
            [(2 * i + 5, *row) for i, row in enumerate(self.sheet)],
            _SHEET_SCHEMA,
            output_dir / "depth_sheet.parquet",
        )
        _write_parquet(
            list(enumerate(self.auxiliary_lines, 4)),
            _AUXILIARY_LINES_SCHEMA,
            output_dir / "aux_lines.parquet",
        )
        _write_parquet(
            self.auxiliary_depths,
            _AUXILIARY_DEPTHS_SCHEMA,
            output_dir / "aux_depths.parquet",
        )
        return str(output_dir)

    def write_csv(self, output_dir: Path) -> str:
        """Write `sensor_csvs/`, `sheet.csv`, `plot.csv` and `plot_depths.csv`; return their folder."""
        (output_dir / "sensor_csvs").mkdir(parents=True)
        for file_id, path, header in self.files:
            texts = [
                text
                for line_file_id, _, text, _ in self.lines
                if line_file_id == file_id
            ]
            texts = [header, *texts] if texts or header is not None else []
            (output_dir / path).parent.mkdir(exist_ok=True)
            (output_dir / path).write_text(
                "".join(f"{text or ''}\n" for text in texts), "utf-8"
            )
        (output_dir / "plot.csv").write_text(
            "".join(f"{t or ''}\r\n" for t in self.auxiliary_lines), "utf-8"
        )
        depths = [("date", "inches"), *self.auxiliary_depths]
        for name, rows in {"sheet.csv": self.sheet, "plot_depths.csv": depths}.items():
            with open(output_dir / name, "w", newline="", encoding="utf-8") as file:
                csv.writer(file).writerows(rows)
        return str(output_dir)
