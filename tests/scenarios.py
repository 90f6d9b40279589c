"""Sensor network test scenarios. All names, readings and faults are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta

from tests.drop_area import DropArea

WORKED_HEADER = "timestamp,0.2 m,-0.1 m,0.0 m,battery"
# The middle three rows fall on 3 November in Alaska time, a 25-hour day because DST ends.
WORKED_LINES = (
    "2024-11-03 07:00:00,-8,0,-2,3.6",
    "2024-11-03 08:00:00,-10,0,-2,3.6",
    "2024-11-03 20:00:00,,1,-4,3.6",
    "2024-11-04 08:30:00,-6,2,-3,3.5",
    "2024-11-04 09:00:00,-12,1,-5,3.5",
)

SEASON_START = date(2025, 12, 20)
SLOT_DAYS = (2, 6, 11, 15, 20, 24)


def make_worked_example() -> DropArea:
    """Build a drop area with one logger file and a short sheet, small enough to verify by hand."""
    area = DropArea()
    area.add_file("site_12.csv", WORKED_HEADER, *WORKED_LINES)
    dates = [
        "11/3/2024",
        "11/4/2024",
        "TBD",
        "12/1/2024",
        "1/5/2025",
        "2/2/2025",
        "3/2/2025",
    ]
    area.add_sheet_row("Site", dates)
    area.add_sheet_row(
        " 12 ", ["10", "buried", "15", "20.5"], remarks='two "lines",\nwith a comma'
    )
    area.add_sheet_row("12", ["99"] * 7)
    area.add_sheet_row("7", ["0"])
    area.add_sheet_row("13")
    return area


def make_empty_network() -> DropArea:
    """Build a drop area containing a single header-only file."""
    area = DropArea()
    area.add_file("site_1.csv", WORKED_HEADER)
    return area


def snow_depth_cm(site: int, day: int) -> float:
    """Return the ground-truth snow depth used to generate the readings in `make_snowy_network`."""
    return float((site * 17) % 50 + day * (1 + site % 3))


def _generate_logger_file(
    site: int, heights: list[float], n_days: int = 26
) -> tuple[str, list[tuple]]:
    """Generate a header and data lines, damping the air temperature by the snow depth above each sensor."""
    rng = random.Random(site)
    lines = []
    for step in range(n_days * 6):
        timestamp = datetime.combine(
            SEASON_START, datetime.min.time(), UTC
        ) + timedelta(hours=9 + 4 * step)
        air_temp = -12 + 6 * math.sin(step * math.pi / 3) + rng.uniform(-1, 1)
        burial_depths_cm = [
            max(0.0, snow_depth_cm(site, step // 6) - 100 * height)
            for height in heights
        ]
        cells = [
            (
                "NA"
                if rng.random() < 0.03
                else round(16 * air_temp * math.exp(-depth / 15)) / 16
            )
            for depth in burial_depths_cm
        ]
        received_at = timestamp + timedelta(
            days=rng.choice([0, 0, 0, 0, 0, 0, 0, 3, 30, 70])
        )
        lines.append(
            (f"{timestamp:%Y-%m-%d %H:%M},{','.join(map(str, cells))}", received_at)
        )
    return f"timestamp,{','.join(f'{height} m' for height in heights)}", lines


def make_snowy_network(n_sites: int = 12) -> DropArea:
    """Build valid files in two sensor layouts whose temperatures predict snow depth, plus one unlabelled file."""
    area = DropArea()
    area.add_sheet_row(
        "Station", [str(SEASON_START + timedelta(day)) for day in SLOT_DAYS]
    )
    layouts = ([0.0, 0.2, 0.4, 0.6, 0.8, 1.2], [1.2, 0.8, 0.6, 0.4, 0.3, 0.2, -0.1])
    for site in range(101, 101 + n_sites):
        header, lines = _generate_logger_file(site, layouts[site % 4 == 0])
        area.add_file(f"site_{site}.csv", header, *lines)
        depths = [snow_depth_cm(site, day) for day in SLOT_DAYS]
        area.add_sheet_row(
            str(site), [str(d) for d in depths], [str(d // 10 * 10 - 5) for d in depths]
        )
    header, lines = _generate_logger_file(500, [0.0, 0.2, 0.4, 0.5])
    area.add_file("site_500.csv", header, *lines)

    header, lines = _generate_logger_file(99, [0.0, 0.2, 0.4, 0.6, 1.7])
    area.auxiliary_lines = [header, *(text for text, _ in lines)]
    area.auxiliary_depths = [
        (SEASON_START + timedelta(d), snow_depth_cm(99, d) / 2.54)
        for d in (0, 1, 9, 90)
    ]
    return area


def add_faulty_files(area: DropArea) -> None:
    """Add one file per skip reason, all based on the site in `make_worked_example`."""
    header, (*body, last) = WORKED_HEADER, WORKED_LINES
    for name in ("probe.csv", "site_007.csv", "site_13.csv", "2024_site_12.csv"):
        area.add_file(name, header, *WORKED_LINES)
    reordered_lines = (
        ",".join(reversed(line.split(","))) for line in (header, *WORKED_LINES)
    )
    area.add_file("site 12 (copy).csv", *reordered_lines)
    area.add_file(
        "site_12_a.csv", header.replace("timestamp", "Timestamp"), *WORKED_LINES
    )
    area.add_file("site_12_b.csv", header, *body, "junk,-12,1,-5,3.5")
    area.add_file("site_12_c.csv", header, *body, ",-12,1,-5,3.5")
    area.add_file("site_12_d.csv", "timestamp,0.2m,0.4 M,0.6 m ,battery", *WORKED_LINES)
    area.add_file("site_12_e.csv", header, *body, last.replace("-12", "ERR"))
    area.add_file("site_12_f.csv", header.replace("battery", "air m"), *WORKED_LINES)
    area.add_file(
        "site_12_g.csv",
        header,
        *(line.replace("-11-", "-06-") for line in WORKED_LINES),
    )
    area.add_file("site_12_h.csv", None)
    area.add_file("site_12_i.csv", header, *body, f"{last},surplus")


def make_edge_case_network() -> DropArea:
    """Build a small snowy network and add every edge case covered by the processing rules."""
    area = make_snowy_network(n_sites=3)
    area.sheet[0][16] = f"{SEASON_START + timedelta(SLOT_DAYS[0]):%m/%d/%y} 15:30"
    area.sheet[0][10] = "late Jan"
    area.add_sheet_row(
        " 12\t", ["-1", "35 cm", "0", "4", "12,5", "NA", " 3e0 "], ["-5", "1", "x"]
    )
    area.add_sheet_row("12", ["-1.0", "8", "1", "9"], remarks="entered\ntwice")
    area.add_sheet_row(None, ["1"] * 7)
    area.add_sheet_row(" ", ["2"] * 7)
    area.add_sheet_row("13")
    area.add_sheet_row("13", ["5"] * 7)
    area.add_sheet_row("007", ["6", "6"], ["6", "6.0"])
    area.add_sheet_row("7.0", ["6", "6"], ["5", "6"])
    area.add_sheet_row("9999", ["20", "131.5", "2"], ["21", "30", "95"])
    area.add_sheet_row("9" * 25, ["30"])
    area.auxiliary_lines += [None, " ", area.auxiliary_lines[3], ",1,2,3,4,5"]

    add_faulty_files(area)
    day = "2025-12-22"
    early_arrival = datetime(2026, 1, 1, tzinfo=UTC)
    late_arrival = datetime(2026, 3, 1, tzinfo=UTC)
    valid_lines = [
        f"{day} {hour}:00,{hour - 20},-{hour % 3}.5" for hour in range(10, 22)
    ]
    for name in (
        "old/site_12.csv",
        "year=2025/site_12.csv",
        ".site_12.csv",
        "site_12.CSV",
        "site_12.csv.bak",
    ):
        area.add_file(name, "timestamp,0.2 m,0.0 m", *valid_lines)
    special_char_names = (
        "_site_12.csv",
        "site_12 at 10:30 %3A+.csv",
        ".site_12 10:30.csv",
        "Rün 12+a 100%20[x].csv",
    )
    for name in (*special_char_names, "s007.csv", "s9999.csv", f"u{'9' * 25}.csv"):
        area.add_file(name, "timestamp,0.2 m,0.0 m", *valid_lines)
    area.add_file(
        "site_12_later.csv",
        "timestamp,0.0 m,0.2 m",
        *((line, early_arrival) for line in valid_lines[:5]),
    )
    area.add_file("site_12_blank_header.csv", " \t", *valid_lines)
    area.add_file("site_12_no_header.csv", None, *valid_lines)
    area.add_file("site_12_no_lines.csv", "timestamp,0.2 m", "", None, " \t ")
    area.add_file("site_12_no_channel.csv", "timestamp,note", "junk,a", f"{day},b,c")
    area.add_file(
        "site_12_all_dropped.csv", "timestamp,0.2 m", f"{day} 12:00,1", "NA,12d"
    )
    area.add_file(
        "site_12_dead.csv",
        "timestamp,3.0 m,0.2 m",
        f"{day} 12:00,NaN,1",
        f"{day} 13:00",
    )
    area.add_file(
        "site_12_quoted.csv",
        'note,"timestamp",10.0 m,"2.0 m",0.20 m,0.2 m,0.2 m,timestamp',
        f'"a, ""b"", c","{day}T23:30:00-09:00", +1.5 ,"-2.",.5,1E+01,ignored,ignored',
        f'"{"long, " * 2000}",{day}T10:00Z,1,2,3,4',
        f'x"y,{day}T10:00:00.123456+18:00,\t1\t,2,#N/A N/A,4',
        f'"unclosed,{day} 11:00,1,2,3,4',
        (",12/22/25 9:00,0,0,0,0", late_arrival),
        ",12/22/2025 8:59:59,-0,0,0,0",
        ",1970-01-01,1,1,1,1",
        ",2099-12-31T23:59:59-18:00,1,1,1,1",
        ",2026-03-08 10:59,1,1,1,1",
        ",2026-03-08 11:00,1,1,1,1",
    )
    area.add_file(
        "site_12_bad_text.csv",
        "timestamp,0.0 m,0.2 m,0.4 m",
        "2025-02-30,0x1F,1e999,1",
        f'{day} 24:00,Infinity,"1,5",1',
        "timestamp,0.0 m,0.2 m,",
        (f"{day} 12:00,−1,1 2,1", late_arrival),
    )
    temps = (
        [0, 0, 85, 0, "", -127, "", 0, 20, 0, 25, 25, 0, 30, -30, 30]
        + [0.5, 1] * 20
        + [5, 99]
    )
    timestamps = [
        datetime(2025, 12, 21) + timedelta(hours=i + 70 * (i > 30))
        for i in range(len(temps))
    ]
    spike_lines = [f"{timestamp},{temp}" for timestamp, temp in zip(timestamps, temps)]
    stuck_clock_lines = [
        f"2000-01-01 00:00:00.5,{temp}" for temp in (1, 50, 1, 1, -40, 1)
    ]
    area.add_file(
        "site_14_spiky.csv",
        "timestamp,0.2 m",
        *reversed(spike_lines),
        *stuck_clock_lines,
        spike_lines[20],
    )
    area.add_file(
        "site_15_stuck.csv",
        "timestamp,0.2 m,0.0 m,0.4 m,-0.1 m,air m",
        *(f"{x},3,0,7" for x in valid_lines),
    )
    area.lines.append((10_000, 1, f"{day} 12:00,1,2", None))
    return area


def make_fuzzed_network(seed: int = 1) -> DropArea:
    """Generate random headers, lines and sheet rows around a DST transition, using edge-case formats."""
    rng, area = random.Random(seed), DropArea()
    column_names = [
        "0.0 m",
        "-0 m",
        "0.2 m",
        "0.20 m",
        ".4 m",
        "1e0 m",
        "+2 m",
        " 3 m",
        '"5 m"',
        '"6 a,b m"',
    ]
    column_names += [
        "7 `x` m",
        "8 😀 m",
        "8 ｚ m",
        "9\tq m",
        "-0.1 m",
        "note",
        "",
        "timestamp",
    ]
    site_keys = ["1", "2", "3", "01", "9999", str(2**63 - 1), str(2**63)]
    invalid_values = [
        "x",
        '"1""2"',
        "1e",
        "+-1",
        "1_0",
        "1\x0b",
        "1e400",
        '"',
        '"1"x',
        "9" * 400,
    ]
    valid_values = [
        "0",
        "-0.0",
        " 1 ",
        '"2"',
        '"1"5',
        "",
        "NaN",
        '" NA "',
        "1e1",
        "00012.",
        "0." + "3" * 120,
    ]
    arrival_times = [
        None,
        *(
            datetime(*day, tzinfo=UTC)
            for day in [(2025, 11, 4), (2026, 1, 1), (2026, 3, 1)]
        ),
    ]

    def generate_timestamp() -> str:
        ts = datetime(2025, 11, 1) + timedelta(
            minutes=30 * rng.randrange(150), microseconds=rng.choice([0, 1])
        )
        utc_offset = rng.choice(
            [
                "Z",
                f"{rng.choice('+-')}{rng.randrange(18):02d}:{rng.choice(['00', '59'])}",
            ]
        )
        return rng.choice(
            [
                f"{ts}",
                f'"{ts} "',
                f"{ts:%Y-%m-%dT%H:%M}{utc_offset}",
                f"11/{ts.day}/25 {ts.hour}:00",
                "NA",
            ]
        )

    def generate_cell(column_name: str, fault_rate: float) -> str:
        if rng.random() < fault_rate:
            return rng.choice(invalid_values)
        return (
            generate_timestamp()
            if column_name == "timestamp"
            else rng.choice([str(rng.randint(-160, 160) / 4), rng.choice(valid_values)])
        )

    area.add_sheet_row(
        "2",
        ["11/1/25", "2025-11-02T23:00-09:00", "5", "11/3/2025 1:00", " 2025-11-02 "],
    )
    for _ in range(25):
        actual_depths = [
            rng.choice([str(rng.randint(-2, 40) / 2), "7", "x", None]) for _ in range(7)
        ]
        area.add_sheet_row(
            rng.choice([*site_keys, None]),
            actual_depths,
            rng.choices(["7", "-1", "99", None], k=7),
        )
    for index in range(60):
        header, fault_rate = [
            *rng.choices(column_names, k=rng.randint(0, 7)),
            "timestamp",
        ], rng.choice([0, 0, 0.02])
        rng.shuffle(header)
        lines = []
        for _ in range(rng.choice([0, 1, 2, 30, 60])):
            cells = [generate_cell(name, fault_rate) for name in header][
                : rng.choice([2, *[9] * 20])
            ]
            lines += [(",".join(cells), rng.choice(arrival_times))] * rng.choice(
                [1, 1, 2]
            )
        area.add_file(
            f"{rng.choice('sS😀ｚ#?')}{rng.choice(site_keys)}_{index}.csv",
            ",".join(header),
            *lines,
        )
    return area
