"""Input tables for the tests. All rows, including the corrupted ones, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripfunnel.models.forest import Node
from tripfunnel.schema import CODED_INPUTS, EVENT_FIELDS, INPUT_TABLES, MODEL_INPUTS
from tripfunnel.scratch import create_local_dataframe

CRAWLER_USER_ID = 2**40 + 7
CSV_HEADER = ",".join(EVENT_FIELDS)

_TREE_NODES_TYPE = pa.list_(
    pa.struct(
        {
            "feature": pa.string(),
            "threshold": pa.float64(),
            "codes": pa.list_(pa.string()),
            "gain": pa.float64(),
            "left_child": pa.int32(),
            "right_child": pa.int32(),
            "leaf_value": pa.float64(),
        }
    )
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_KNOWN_CODES = ["AAA", "BBB", "CCC", "ANT", "DLN", "POL", "SEA", "MNY", "A-B", "ÜMP"]
# Synthetic edge cases: valid boundary values, and invalid values just past the boundary.
_EDGE_CASE_CODES = [
    "aaa",
    "AAA ",
    "A",
    "B-C",
    "C",
    "ＡＡＡ",
    "🛫",
    "X" * 3000,
    'Q,"Q"',
    "BAD",
    "",
    None,
]
_EDGE_CASE_TIMESTAMPS = [
    *(
        "2017-04-29 00:00:00",
        "2017-05-01 00:00:00",
        "2017-05-01 00:00:01",
        "2017-03-12 02:30:00",
    ),
    *(
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "1582-10-10 12:00:00",
        "0000-01-01 00:00:00",
    ),
    *(
        "2017-04-28 24:00:00",
        "2017-04-28 23:59:60",
        "2017-02-29 10:00:00",
        "2017-4-28 10:00:00",
    ),
    *(
        "2017-04-28T10:00:00",
        "2017-04-28 10:00:00\n",
        "2017-04-28 10:00:00.5",
        "2017-04-28",
    ),
    *("２０１７-04-28 10:00:00", " 2017-04-28 10:00:00", "now", "", None),
]
_EDGE_CASE_DATES = [
    *("2016-02-29", "0001-01-01", "9999-12-31", "2017-02-30", "0000-01-01", "2017-6-3"),
    *("2017-06-03 ", "2017-06-03 00:00:00", "today", " ", "", None),
]


def make_event(seq: int, ts: str | None = "2017-04-24 10:00:00", **overrides) -> dict:
    """Return a raw log row for a valid search event, with ``overrides`` applied."""
    row = {
        "seq": seq,
        "ts": ts,
        "event_type": "search",
        "user_id": 1,
        "date_from": "2017-05-10",
        "date_to": "2017-05-17",
        "origin": "AAA",
        "destination": "BBB",
        "num_adults": 1,
        "num_children": 0,
        "received_at": datetime(2017, 4, 24, 10),
    }
    return row | overrides


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return create_local_dataframe(spark, rows, INPUT_TABLES[table_name])


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write each input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in INPUT_TABLES.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES.get(dtype, _TREE_NODES_TYPE)
                for column, dtype in columns.items()
            }
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    log = make_edge_case_log(rng)
    return {
        "travel_log": log,
        "log_files": _make_log_files(rng, log),
        "airport_points": _make_airport_points(rng),
        "country_cache": _make_country_cache(),
        "geo_places": _make_geo_places(rng),
        "score_log": _make_scores(rng, log),
        "model_trees": _make_trees(rng),
    }


def make_edge_case_log(rng: random.Random, n_visits: int = 220) -> list[dict]:
    """Generate an event log skewed by one crawler user and one heavily duplicated row."""
    rows = []
    for _ in range(n_visits):
        user_id = (
            CRAWLER_USER_ID
            if rng.random() < 0.35
            else rng.choice([-5, 0, 2**62, *range(1, 70)])
        )
        event_time = datetime(2017, 4, 25) + timedelta(
            minutes=rng.randrange(8 * 24 * 60)
        )
        trip = {}
        for _ in range(rng.randint(1, 6)):
            trip = (
                trip if trip and rng.random() < 0.5 else _random_trip(rng, event_time)
            )
            event_time += timedelta(seconds=rng.choice([0, 0, 90, 400, 5000]))
            rows.append(make_event(0, str(event_time), user_id=user_id, **trip))
        for _ in range(
            rng.choice([0] * 12 + [1] if user_id == CRAWLER_USER_ID else [0, 1, 1, 3])
        ):
            event_time += timedelta(seconds=rng.randint(1, 60))
            rows.append(
                make_event(
                    0, str(event_time), event_type="book", user_id=user_id, **trip
                )
            )
    edge_cases_by_field = {
        "ts": _EDGE_CASE_TIMESTAMPS,
        "date_from": _EDGE_CASE_DATES + [None] * 15,
        "date_to": _EDGE_CASE_DATES,
        "origin": _EDGE_CASE_CODES * 3,
        "destination": _EDGE_CASE_CODES * 3,
        "event_type": ["Book", "book ", "view", "", None] * 4,
        "user_id": [None] * 5 + [900, 901],
        "num_adults": [None, -1, 2**31 - 1] * 3,
        "num_children": [None, -(2**31)] * 3,
    }
    for field, values in edge_cases_by_field.items():
        for row, value in zip(rng.sample(rows, len(values)), values, strict=True):
            row[field] = value
    midnight = "2017-04-27 00:00:00"
    rows += [
        make_event(0, midnight, user_id=902, date_from=None),
        make_event(0, midnight, user_id=902, date_from=""),
        make_event(0, midnight, user_id=902, date_from="2017-04-27"),
        make_event(0, user_id=903, event_type=None),
        make_event(0, user_id=904, origin="A-B", destination="C"),
        make_event(0, user_id=904, origin="A", destination="B-C"),
    ]
    rows += [
        dict(row)
        for row in rng.sample(rows, 40) + [make_event(0, user_id=905)] * n_visits
    ]
    out_of_order_keys = _EDGE_CASE_TIMESTAMPS[:3]
    rows.sort(
        key=lambda row: (
            (row["ts"] or "") if rng.random() < 0.8 else rng.choice(out_of_order_keys)
        )
    )
    for index, row in enumerate(rows):
        row["seq"] = 2**33 + 3 * index
        row["received_at"] = datetime(2017, 4, 25) + timedelta(days=9) * index / len(
            rows
        )
    rng.shuffle(rows)
    return rows


def _random_trip(rng: random.Random, event_time: datetime) -> dict:
    departure_date = event_time.date() + timedelta(days=rng.choice([0, 1, 9, 40]))
    return_date = departure_date + timedelta(days=rng.choice([-1, 0, 7]))
    return {
        "date_from": str(departure_date),
        "date_to": str(return_date) if rng.random() < 0.75 else None,
        "origin": rng.choice(_KNOWN_CODES),
        "destination": rng.choice(_KNOWN_CODES),
        "num_adults": rng.randint(1, 3),
        "num_children": rng.randint(0, 1),
    }


def _make_log_files(rng: random.Random, log: list[dict]) -> list[dict]:
    pool = [
        row
        for row in rng.sample(log, 150) + make_edge_case_log(rng, 40)
        if "\n" not in (row["ts"] or "")
    ]

    def make_csv(fields: list[str], quote_all: bool, line_terminator: str) -> str:
        def format_cell(value: object) -> str:
            value = "" if value is None else str(value)
            return (
                '"' + value.replace('"', '""') + '"'
                if quote_all or '"' in value
                else value
            )

        records = [fields] + [
            [row[field] for field in fields] for row in rng.sample(pool, 90)
        ]
        return line_terminator.join(
            ",".join(map(format_cell, record)) for record in records
        )

    valid_line = "2017-04-24 10:00:00,search,77,2017-05-10,,AAA,BBB,1,0"
    # Deliberately malformed or borderline CSV lines.
    edge_case_lines = [
        *(
            "",
            " ",
            ",,,,,,,,",
            valid_line[:30],
            valid_line + ",",
            valid_line + "\r\r",
            valid_line.replace("AAA", "A\rA"),
        ),
        *(
            valid_line.replace("AAA", field)
            for field in ('A"A', '"AA', '"A"A', ' "A"', '""', '"""",""')
        ),
        *(
            valid_line.replace("77", user_id)
            for user_id in ("+7", "7.0", " 7", "٧", "-", "-0", "9" * 19)
        ),
        *(
            valid_line.replace(",1,", f",{n},")
            for n in (2**31, -(2**31), "two", "0" * 30 + "3", '"4"')
        ),
        *(CSV_HEADER, valid_line, valid_line, valid_line + "\r"),
    ]
    fields = list(EVENT_FIELDS)
    duplicated_csv = make_csv(fields, False, "\n") + "\n"
    csv_texts = [
        duplicated_csv,
        "\N{BYTE ORDER MARK}" + make_csv(fields[::-1], True, "\r\n"),
        "\n".join([CSV_HEADER, *edge_case_lines]),
        *(
            None,
            "",
            CSV_HEADER,
            "status,message\n503,not ready\n",
            f"\n{CSV_HEADER}\n{valid_line}",
        ),
        *(
            f"{header}\n{valid_line}"
            for header in (CSV_HEADER + ",x", CSV_HEADER.replace("origin", "ts"))
        ),
        duplicated_csv,
        make_csv(fields, False, "\r\n") + "\r\n\r\n",
    ]
    return [
        {
            "file_id": 2**35 + 5 * n,
            "file_name": "x.csv",
            "received_at": log[n]["received_at"],
        }
        | {"csv_text": csv_text}
        for n, csv_text in enumerate(csv_texts)
    ]


def _make_airport_points(rng: random.Random) -> list[dict]:
    points = [
        *(
            ("AAA", 12.5, 20.0),
            ("ANT", -12.5, -160.0),
            ("CCC", 10.0, 0.0),
            ("POL", 90.0, 0.0),
        ),
        *(("BBB", 0.0, 9.0), ("BBB", 0.0, 9.0), ("BBB", 0.0, 11.0), ("BBB", 91.0, 0.0)),
        *(
            ("DLN", -17.0, 179.9),
            ("FAR", 5.0, 179.0),
            ("FAR", 5.0, -179.0),
            ("SEA", -60.0, -100.0),
        ),
        *(
            ("A-B", 40.0, 40.0),
            ("ÜMP", 50.0, 8.0),
            ("aaa", 1.0, 1.0),
            (" PAD ", 10.1, 0.1),
        ),
        *(
            ("BAD", None, 5.0),
            ("BAD", float("nan"), 5.0),
            ("", 1.0, 1.0),
            (None, 1.0, 1.0),
        ),
        *(
            ("MNY", rng.randrange(-80, 80) / 2, rng.randrange(-300, 300) / 2)
            for _ in range(64)
        ),
    ]
    return [
        dict(zip(("iata_code", "lat", "lon"), point, strict=True)) for point in points
    ]


def _make_country_cache() -> list[dict]:
    countries = {
        "AAA": 'Côte d\'Or, "Old"',
        "BBB": "Borduria",
        "CCC": "Borduria",
        "ANT": "NA",
    }
    countries |= {
        "DLN": "",
        "POL": None,
        "MNY": "UNKNOWN",
        "SEA": "NA",
        "OLD": None,
        "BAD": "Gone",
    }
    return [
        {"iata_code": code, "lat": 0.0, "countries": name}
        for code, name in countries.items()
    ]


def _make_geo_places(rng: random.Random) -> list[dict]:
    places = [
        *(
            (-17.0, -179.8, "Across"),
            (-17.0, 179.0, "Same side"),
            (89.0, 170.0, "Far North"),
        ),
        *(
            (10.0, 0.0, ""),
            (10.0, 0.0, None),
            (10.5, 0.0, "Tie, won"),
            (10.5, 0.0, "Tie, lost"),
        ),
        *(
            (-60.0, 260.0, "Off the map"),
            (None, -100.0, "Nowhere"),
            (-61.8, -100.0, "Too far"),
        ),
        *(
            (rng.uniform(-3, 16), rng.uniform(5, 23), rng.choice([" Ä ", "NA"]))
            for _ in range(200)
        ),
        *(
            (50.0 + rng.gauss(0, 0.05), 8.0 + rng.gauss(0, 0.05), "Crowded")
            for _ in range(200)
        ),
    ]
    return [
        {"place_id": 2**34 + n, "lat": lat, "lon": lon, "country": country}
        for n, (lat, lon, country) in enumerate(places)
    ]


def _make_scores(rng: random.Random, log: list[dict]) -> list[dict]:
    def noisy_score(booked: int) -> float:
        return min(1.0, max(0.0, rng.gauss(0.35 + 0.25 * booked, 0.25)))

    models = {
        "tied": (400, lambda booked: round(noisy_score(booked), 1)),
        "distinct": (600, noisy_score),
        "crowded": (300, lambda booked: 0.5 + noisy_score(booked) * 1e-7),
        "constant": (60, lambda booked: 0.3),
        "separable": (80, lambda booked: 0.6 + (booked - rng.random()) / 10),
        "reversed": (80, lambda booked: 0.01 + noisy_score(1 - booked) / 2),
        "no bookings": (40, noisy_score),
        "only bookings": (20, noisy_score),
        "late": (20, noisy_score),
    }
    seqs = [None, -1, *(row["seq"] for row in log[:150])]
    rows = []
    for name, (count, scorer) in models.items():
        for _ in range(count):
            booked = {"no bookings": 0, "only bookings": 1}.get(
                name, int(rng.random() < 0.3)
            )
            hours = rng.randrange(150 if name == "late" else 0, 8 * 24, 6)
            rows.append(
                {
                    "seq": seqs[2] if rng.random() < 0.3 else rng.choice(seqs),
                    "model_name": name,
                    "ts": datetime(2017, 4, 25) + timedelta(hours=hours),
                    "booked": booked,
                    "score": scorer(booked),
                }
            )
    for field, values in (
        ("score", [None, float("nan"), -1.0, 1.5]),
        ("booked", [None, -1, 2]),
    ):
        for row, value in zip(
            rng.sample(rows, 3 * len(values)), 3 * values, strict=True
        ):
            row[field] = value
    rows.append({"model_name": "broken", "ts": datetime(1500, 1, 1)})
    rng.shuffle(rows)
    rows = [row | {"score_id": 2**36 + 7 * n} for n, row in enumerate(rows)]
    return rows + rng.sample(rows, 30) + [rows[0]] * 200


def _make_trees(rng: random.Random) -> list[dict]:
    def build_subtree(nodes: list, depth: int) -> int:
        index = len(nodes)
        nodes.append(Node(leaf_value=rng.randint(-40, 40) / 64))
        if depth and (index == 0 or rng.random() < 0.7):
            feature = rng.choice([name for name in MODEL_INPUTS[2:] + CODED_INPUTS * 2])
            split_rule = {"threshold": rng.choice([-1.0, 0.0, 0.5, 1.0, 3.0, 90.0])}
            if feature in CODED_INPUTS:
                routes = [f"{a}-{b}" for a in _KNOWN_CODES for b in _KNOWN_CODES] + [
                    "A-B-C"
                ] * 30
                codes = (
                    routes if feature == "od_pair" else _KNOWN_CODES + _EDGE_CASE_CODES
                )
                split_rule = {
                    "codes": rng.sample(codes, rng.randrange(len(codes) // 2))
                }
            children = {
                "right_child": build_subtree(nodes, depth - 1),
                "left_child": build_subtree(nodes, depth - 1),
            }
            nodes[index] = Node(
                feature, gain=float(rng.randrange(4)), **split_rule, **children
            )
        return index

    time_gap_split = Node("dt_ts", 60.0, gain=9.0, left_child=1, right_child=2)
    trees = [[time_gap_split, Node(leaf_value=0.25), Node(leaf_value=-1.0)]] * 2 + [
        [Node(leaf_value=0.0)]
    ]
    for _ in range(13):
        trees.append([])
        build_subtree(trees[-1], 4)
    rows = [
        {"round_no": 3 * n - 4, "nodes": [node._asdict() for node in nodes]}
        for n, nodes in enumerate(trees)
    ]
    return rows[::-1]
