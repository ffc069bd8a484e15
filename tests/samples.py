"""Sample test data. All names, locations and data quality issues are synthetic."""

import csv
import io
import random
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from routepulse.feed import Feed
from routepulse.schemas import FEED_TABLES, STORED_TABLES, WEEKDAYS

MONDAY = datetime(2023, 11, 27).date()

# A feed small enough to verify results by hand. Route r1 branches at B, and r4 has no name.
TOWN_CSV_FILES = {
    "agency": "agency_id,agency_name\na1,Example Transit\n",
    "stops": """stop_id,stop_name,stop_lat,stop_lon
A,Alpha,52.5001,13.40
B,Beta,52.50,13.42
C,Gamma,52.52,13.42
D,"Delta, East",52.50,13.44
007,Unserved,52.60,13.50
""",
    "routes": "route_id,route_short_name,route_type\nr1,100,700\nr2,20,3\nr3,M4,900\nr4,,3\n",
    "calendar": f"""service_id,{",".join(WEEKDAYS)},start_date,end_date
wk,1,1,1,1,1,0,0,20231127,20231127
we,0,0,0,0,0,1,1,20231101,20231231
cx,1,1,1,1,1,0,0,20231101,20231231
old,1,1,1,1,1,0,0,20231101,20231126
""",
    "calendar_dates": """service_id,date,exception_type
ex,20231127,1
cx,20231127,2
we,20231128,1
""",
    "trips": """trip_id,route_id,service_id,direction_id,shape_id
t1,r1,wk,0,s1
t2,r1,wk,0,s1
t3,r1,ex,0,s2
t4,r2,wk,0,s3
t5,r3,wk,0,
t6,r2,cx,0,s3
t7,r2,we,0,s3
t8,r4,wk,0,
""",
    "stop_times": """trip_id,stop_sequence,stop_id,arrival_time,departure_time
t1,0,A,08:00:00,08:00:00
t1,1,B,08:05:00,08:05:00
t1,2,C,08:10:00,08:10:00
t2,0,A,23:55:00,23:55:00
t2,1,B,24:00:00,24:00:00
t2,2,C,24:05:00,24:05:00
t3,0,A,08:55:00,08:55:00
t3,1,B,08:59:00,09:00:00
t3,2,D,09:05:00,09:05:00
t4,0,A,7:00:00,7:00:00
t4,1,B,7:05:00,7:05:00
t5,0,B,10:00:00,10:00:00
t5,1,C,10:05:00,10:05:00
t5,2,B,10:10:00,10:10:00
t6,0,A,11:00:00,11:00:00
t6,1,B,11:05:00,11:05:00
t7,0,A,12:00:00,12:00:00
t7,1,B,12:05:00,12:05:00
t8,0,A,13:00:00,13:00:00
t8,1,B,13:05:00,13:05:00
""",
    "shapes": """shape_id,shape_pt_sequence,shape_pt_lat,shape_pt_lon
s1,0,52.50,13.40
s1,1,52.50,13.41
s1,2,52.50,13.42
s1,3,52.51,13.42
s1,4,52.52,13.42
s2,0,52.50,13.40
s2,1,52.50,13.41
s2,2,52.50,13.42
s2,3,52.50,13.44
s3,0,52.50,13.40
s3,1,52.50,13.41
s3,2,52.50,13.42
""",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
PARSERS = {
    "string": str,
    "bigint": int,
    "double": float,
    "boolean": {"0": False, "1": True}.__getitem__,
}


def make_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in STORED_TABLES[name].items()
    )
    return pa.Table.from_pylist(list(records), schema)


def table(spark, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named table's schema. Omitted columns except feed_id are null."""
    return spark.createDataFrame(
        make_arrow_table(name, ({"feed_id": "town", **r} for r in records))
    )


def parse_csv_table(name: str, text: str) -> list[dict]:
    parsers = {column: PARSERS[dtype] for column, dtype in FEED_TABLES[name].items()}
    return [
        {"feed_id": "town"}
        | {key: parsers[key](value) for key, value in record.items() if value}
        for record in csv.DictReader(io.StringIO(text))
    ]


def make_town_feed(spark, **overrides: str) -> Feed:
    """Build the sample town feed, optionally overriding tables with the given CSV text."""
    return Feed(
        lambda name: table(
            spark, name, parse_csv_table(name, (TOWN_CSV_FILES | overrides)[name])
        )
    )


def save(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each table to a Parquet file in the folder and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def make_town_zip(prefix: str = "", **overrides: str | bytes | None) -> bytes:
    """Build a ZIP archive of the town feed. Overrides replace members; None omits a member."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in (TOWN_CSV_FILES | overrides).items():
            if content is not None:
                archive.writestr(zipfile.ZipInfo(f"{prefix}{name}.txt"), content)
    return buffer.getvalue()


def make_delivery(
    delivery_id: int, content: bytes | None, feed_id: str = "town", day: int | None = 1
) -> dict:
    """Build an archive record published on the given October day and received in ID order."""
    return {
        "delivery_id": delivery_id,
        "feed_id": feed_id,
        "published_at": day and datetime(2023, 10, day, tzinfo=UTC),
        "received_at": datetime(2023, 11, 1, tzinfo=UTC) + timedelta(hours=delivery_id),
        "content": content,
    }


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate three small feeds with nulls, duplicates, key conflicts, malformed strings and geometric ties."""
    rng = random.Random(seed)
    tables: dict[str, list[dict]] = {name: [] for name in FEED_TABLES}
    stop_ids = [
        "7",
        "007",
        "s",
        "S",
        "S ",
        "a - b",
        "a",
        "b - c",
        "é",
        "e\u0301",
        "ｚ",
        "😀",
        "",
    ]
    names = ["100", "20", "M41", "m41", "NA", "20 ", "ｚ", "😀", "", "x" * 253 + "é"]
    valid_dates = [
        "20231120",
        "20231125",
        "20231126",
        "20231127",
        "20231128",
        "20231205",
    ]
    invalid_dates = [
        "2023-11-27",
        "20231131",
        "20231127 ",
        "20231127\n",
        "2023112",
        "２０２３1127",
    ]
    invalid_times = [
        "",
        "  ",
        "8h",
        "07:61:00",
        "7:00",
        "1000:00:00",
        "\t7:00:00",
        "7:00:00\n",
        "７:00:00",
    ]

    def random_time() -> str:
        hour = rng.choice([0, 1, 6, 7, 8, 8, 8, 9, 9, 22, 23, 24, 25, 47, 48, 120])
        time = f"{rng.choice(['', '0', ' '])}{hour}:{rng.choice(['00', '06', '30', '59'])}:00"
        return (
            rng.choice(invalid_times)
            if rng.random() < 0.1
            else time + rng.choice(["", "", " "])
        )

    for feed_id, lon, lat in [
        ("messy", 13.25, 52.5),
        ("Messy", 13.25, 52.5),
        ("../é f", 0.0, 0.0),
    ]:

        def add_record(name: str, **values) -> None:
            record = {
                key: value for key, value in values.items() if rng.random() > 0.04
            }
            tables[name] += [{"feed_id": feed_id, **record}] * rng.choice([1, 1, 1, 2])

        def random_coordinate(origin: float) -> float:
            # Power-of-two offsets keep floating-point arithmetic exact, so rounding cannot break ties.
            return rng.choice(
                [origin + rng.randint(-3, 3) / 512] * 30 + [200.0, float("nan")]
            )

        def random_id(prefix: str, count: int) -> str:
            return f"{prefix}{rng.randrange(count)}"

        for _ in range(4):
            add_record(
                "agency",
                agency_id=rng.choice(["a0", "a1", None]),
                agency_name=rng.choice(names),
            )
        for _ in range(24):
            add_record(
                "stops",
                stop_id=rng.choice(stop_ids),
                stop_name=rng.choice(names),
                stop_lon=random_coordinate(lon),
                stop_lat=random_coordinate(lat),
                parent_station=rng.choice([*stop_ids, *[None] * 10, "nowhere"]),
            )
        for _ in range(12):
            add_record(
                "routes",
                route_id=random_id("r", 6),
                agency_id=random_id("a", 3),
                route_short_name=rng.choice([*names, None]),
                route_type=rng.choice([3, 3, 700, 700, 704, 900]),
            )
        for _ in range(8):
            start, end = sorted(rng.choices(valid_dates * 6 + invalid_dates, k=2))
            weekday_flags = {weekday: rng.random() < 0.8 for weekday in WEEKDAYS}
            add_record(
                "calendar",
                service_id=random_id("c", 4),
                start_date=start,
                end_date=end,
                **weekday_flags,
            )
        add_record("calendar_dates", service_id="c0", date="20231127", exception_type=1)
        for _ in range(14):
            exception_type = rng.choice([1, 1, 1, 2, 3])
            day = rng.choice(valid_dates * 3 + invalid_dates)
            add_record(
                "calendar_dates",
                service_id=random_id("c", 5),
                date=day,
                exception_type=exception_type,
            )
        for _ in range(70):
            add_record(
                "trips",
                trip_id=random_id("t", 60),
                route_id=random_id("r", 7),
                service_id=random_id("c", 5),
                shape_id=random_id("h", 7),
                direction_id=rng.choice([0, 1, None]),
            )
        for _ in range(400):
            add_record(
                "stop_times",
                trip_id=random_id("t", 62),
                stop_id=rng.choice([*stop_ids, "nowhere"]),
                stop_sequence=rng.randrange(-1, 8),
                arrival_time=random_time(),
                departure_time=random_time(),
            )
        for shape_index, num_points in enumerate([1, 2, 4, 8, 12]):
            for _ in range(num_points):
                position = {
                    "shape_pt_lon": random_coordinate(lon),
                    "shape_pt_lat": random_coordinate(lat),
                }
                sequence = rng.randrange(-2, 12) * 20_000
                add_record(
                    "shapes",
                    shape_id=f"h{shape_index}",
                    shape_pt_sequence=sequence,
                    **position,
                )
        for sequence in range(3):
            fixed_position = {"shape_pt_lon": lon, "shape_pt_lat": 1.0}
            add_record(
                "shapes", shape_id="h5", shape_pt_sequence=sequence, **fixed_position
            )
    return tables
