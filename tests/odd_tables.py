"""Small test tables with edge-case values and hot keys. Names and malformed text are synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.rows import (
    NOON,
    house,
    loaded_house,
    person,
    house_batch_row,
    person_batch_row,
)

NAN, INFINITY = float("nan"), float("inf")
HOT_OWNER_ID = 1

NAMES = [
    *(
        None,
        "",
        " ",
        "Ada",
        " ada ",
        "ADA",
        "Adda",
        "Ida",
        "Ad",
        "A😀a",
        "A😁a",
        "Ad a",
        "\tAda",
    ),
    *(
        "Zoé",
        "Zoé",
        "İda",
        "ΟΔΟΣ",
        "οδος",
        'say "hi"',
        "a,b",
        "back\\slash",
        "\\N",
        "null",
    ),
    *("two\nlines", "cr\r\nlf", "cr\r", '"', "#hash", "x" * 50),
]

BIRTHPLACES = [
    *(
        None,
        "",
        " ",
        "null",
        "{}",
        "17",
        '"text"',
        "[35.7, 51.3]",
        '[{"lat": 35.7, "long": 51.3}]',
    ),
    '{"lat": 35.7, "long": 51.3}',
    '{"lat": 35.6, "long": 51.5}',
    '{"lat":35.80,"long":51.24}',
    '{"long": 51.41, "lat": 35.65}',
    '{\n "lat": 3.57e+1,\t"long": 5130E-2 }\n',
    '{"lat": 35.7, "long": 51.3}\n',
    '{"lat": "35.7", "long": 51.3}',
    '{"lat": 35.7}',
    '{"Lat": 35.7, "LONG": 51.3}',
    '{"l\\u0061t": 35.71, "long": 51.31}',
    '{"lat": 1, "lat": 35.72, "long": 51.32}',
    '{"lat": 35.7, "lat": "x", "long": 51.3}',
    '{"lat": 35.7, "lat": null, "long": 51.3}',
    '{"lat": [35.7], "long": {"long": 51.3}}',
    '{"lat": true, "long": "51.3|"}',
    '{"old": {"lat": 1, "long": 2}, "note": "\\"lat\\": 3\\\\", "lat": 35.73, "long": 51.33}',
    '{"lat": 35.700000005, "long": -51.300000005}',
    '{"lat": 35.70000000499999999999, "long": 0.00000001}',
    '{"lat": -0.000000001, "long": -0.0}',
    '{"lat": 1e-999999999, "long": 0e99}',
    '{"lat": 90, "long": -180}',
    '{"lat": 90.000000001, "long": 100}',
    '{"lat": 10, "long": 1e30}',
    '{"lat": 35.7, "long": 51.3} x',
    '{"lat": 35.7, "long": 51.3}{}',
    '{"lat": 35.7, "long": 51.3}, "more": 1',
    '{"lat": 35.7, "long": 51.3,}',
    '{"lat": 035.7, "long": 51.3}',
    '{"lat": 35., "long": +51.3}',
    '{"lat": NaN, "long": 51.3}',
    "{'lat': 35.7, 'long': 51.3}",
    '{"lat": 35.7, "long": 51.3, "note": "raw\ttab"}',
    '{"lat": 35.7, "lo',
]

BIRTHDAYS = [
    None,
    *[date(1970, 1, 1)] * 4,
    date(1950, 1, 1),
    date(2000, 12, 31),
    date(1, 1, 1),
]

BIRTHDAY_TEXTS = [
    *(
        None,
        "",
        "2000-02-29",
        "1900-02-29",
        "0001-01-01",
        "0000-01-01",
        "9999-12-31",
        "1582-10-10",
    ),
    *(
        "1980-5-17",
        " 1980-05-17",
        "1980-05-17\n",
        "1980-05-17T00",
        "1980-13-01",
        "１９８０-05-17",
    ),
]

EDGE_CASE_HOUSE_VALUES = {
    "area": [None, 0, -3, 59, 60, 200, 201, 509, 514, 2**31 - 1, -(2**31)],
    "number_of_bedroom": [None, NAN, 0.0, -0.0, 1.1, 4.0, 1e39],
    "number_of_bathroom": [None, NAN, INFINITY, -INFINITY, 1 / 3, 2.5],
    "year": [
        None,
        "",
        " ",
        "2010\n",
        " 2010",
        "２０１５",
        "1999",
        "2000",
        "2026",
        "2027",
        'a,"b"',
    ],
    "plot_size": [None, 0, -1, 60, 61],
    "floor": [None, 0, -1, 10, 11],
    "is_plot_owned": [None, True],
    "parking_lot_owned": [None, 0, 5, 6],
    "is_single_unit": [None, True],
    "owner_id": [None, None, 999_999, 2**40, -7],
    "house_price": [
        None,
        0,
        -1,
        2**31 - 1,
        2**31,
        -(2**31),
        -(2**31) - 1,
        2**63 - 1,
        2**63 - 2,
    ],
    "time_stamp": [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2026, 1, 10, 23, 59, 59, 999_999),
        datetime(2026, 3, 8, 2, 30, 7, 250_000),
    ],
}

# Gaps between timestamps, in seconds, on both sides of the session and outage thresholds.
GAP_SECONDS = [0, 0, 0.25, 1, 14.999999, 60, 60.000001, 300, 300.000001, 3600, 40_000]


def generate_edge_case_tables(seed=0):
    """Return a mapping from each table name to its rows, as a list of dicts in random order."""
    rng = random.Random(seed)
    persons = _generate_persons(rng)
    houses = _generate_houses(rng, [row["id"] for row in persons])
    tables = {
        "persons": persons,
        "houses": houses,
        "loaded_houses": _generate_loaded_houses(rng, houses, persons),
        "house_extracts": _with_duplicates(rng, _generate_extracts(rng, houses)),
        "person_batches": _with_duplicates(rng, _generate_person_batches(rng)),
        "house_batches": _with_duplicates(rng, _generate_house_batches(rng, houses)),
        "run_history": _with_duplicates(rng, _generate_run_history(rng)),
    }
    tables["loaded_house_files"] = _assign_to_files(
        random.Random(seed), tables["loaded_houses"]
    )
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_persons(rng):
    ids = [-7, *range(1, 150), 152, 2**40, 2**40 + 1]
    national_codes = [
        None,
        "",
        "0",
        "000",
        "42",
        "0000000042",
        "000000004x",
        "0000000042\n",
        "9" * 25,
        "４２",
    ]
    return [
        person(
            person_id,
            f_name=rng.choice(NAMES),
            l_name=rng.choice(["Stone", "Stone", "stones", rng.choice(NAMES)]),
            place_of_birth=BIRTHPLACES[index % len(BIRTHPLACES)],
            birthday=rng.choice(BIRTHDAYS),
            **(
                {"national_code": rng.choice(national_codes)}
                if rng.random() < 0.2
                else {}
            ),
        )
        for index, person_id in enumerate(ids)
    ]


def _generate_houses(rng, person_ids):
    ids = [
        -1001,
        -1000,
        -1,
        0,
        *rng.sample(range(3800, 4500), 650),
        2**33,
        2**62,
        2**62 + 1,
    ]
    houses, timestamp = [], NOON
    for house_id in sorted(ids):
        timestamp += timedelta(seconds=rng.choice(GAP_SECONDS))
        row = house(
            house_id,
            area=rng.randint(95, 110),
            year=rng.choice(["2010", "2011"]),
            floor=rng.randint(1, 2),
            owner_id=(
                HOT_OWNER_ID if rng.random() < 0.5 else rng.choice(person_ids[:100])
            ),
            house_price=rng.randint(9000, 15_000),
            time_stamp=timestamp,
        )
        for column, values in EDGE_CASE_HOUSE_VALUES.items():
            if rng.random() < 0.08:
                row[column] = rng.choice(values)
        is_retried = houses and rng.random() < 0.1
        houses.append(rng.choice(houses) | {"id": house_id} if is_retried else row)
    return houses


def _generate_loaded_houses(rng, houses, persons):
    full_names = {
        row["id"]: " ".join(
            name for name in (row["f_name"], row["l_name"]) if name is not None
        )
        for row in persons
    }
    edits = [
        {"owner_full_name": ""},
        {"house_price": 1},
        {"number_of_bedroom": NAN},
        {"year": "😀"},
    ]
    rows = [loaded_house(77, time_stamp=datetime(2025, 1, 1))] * 200
    for row in houses[:500]:
        if None in row.values() or abs(row["house_price"]) >= 2**31:
            target_row = loaded_house(row["id"])
        else:
            overrides = {
                "person_id": row["owner_id"],
                "owner_full_name": full_names.get(row["owner_id"], ""),
                "time_stamp": row["time_stamp"].replace(microsecond=0),
            }
            target_row = loaded_house(row["id"], **row | overrides)
        is_in_clean_range = 3900 < row["id"] < 4050
        num_copies = 1 if is_in_clean_range else rng.choice([0, 0, 1, 1, 1, 2, 3])
        for _ in range(num_copies):
            is_edited = not is_in_clean_range and rng.random() < 0.2
            rows.append(target_row | rng.choice(edits) if is_edited else target_row)
    return rows


def _assign_to_files(rng, loaded_rows):
    """Assign rows to files by ID range, plus a few with mixed IDs and times around 5 January."""
    midnight, rows = datetime(2026, 1, 5), []
    for row in loaded_rows:
        file_id = row["id"] // 40 if rng.random() < 0.9 else -rng.randint(100, 102)
        offset = file_id % 3 - 1 if file_id > -100 else rng.choice([-1, 0, 1, 10**9])
        written_at = midnight + timedelta(microseconds=offset)
        rows.append(row | {"file_id": file_id, "written_at": written_at})
    return rows


def _generate_extracts(rng, houses):
    rows = []
    for index, row in enumerate(rng.sample(houses, 200)):
        for run in rng.sample(range(900), 800 if index == 0 else rng.randint(1, 5)):
            column = rng.choice(["owner_id", "house_price", "area"])
            override = {
                column: rng.choice([row[column]] * 8 + EDGE_CASE_HOUSE_VALUES[column])
            }
            downtime = timedelta(days=4 if run > 600 else 0)
            extracted_at = NOON + run * timedelta(minutes=30) + downtime
            rows.append(row | override | {"extracted_at": extracted_at})
    return rows


def _generate_person_batches(rng):
    conflicting_codes = [f"77{number}" for number in range(25)]
    edge_case_values = {
        "f_name": [None, "😀" * 50, "x" * 50 + " "],
        "l_name": ["", "y" * 51],
        "national_code": [
            None,
            None,
            "",
            "0000000005",
            "12345678901",
            *conflicting_codes * 2,
        ],
        "place_of_birth": BIRTHPLACES,
        "birthday": BIRTHDAY_TEXTS,
    }
    rows = []
    for batch_id in range(1, 250):
        for row_no in range(1, rng.randint(2, 4)):
            column = rng.choice([*edge_case_values, "national_code"])
            rows.append(
                person_batch_row(
                    batch_id, row_no, **{column: rng.choice(edge_case_values[column])}
                )
            )
    return rows


def _generate_house_batches(rng, houses):
    small_batch_rows = [
        house_batch_row(batch_id, row_no, **rng.choice(houses))
        for batch_id in range(1, 80)
        for row_no in range(1, rng.randint(2, 12))
    ]
    return small_batch_rows + [
        house_batch_row(2**35, row_no) for row_no in range(1, 900)
    ]


def _generate_run_history(rng):
    rows, target_ids = [], 0
    for run in range(120):
        new_rows = rng.choice([0, 5, 9])
        row = {
            "time_stamp": NOON + timedelta(minutes=30 * (run // 2)),
            "target_ids": target_ids,
            "new_rows": new_rows,
            "old_rows": rng.choice([target_ids] * 5 + [2**63 - 1]),
            "total_rows": target_ids + new_rows,
        }
        rows.append(row | {rng.choice(list(row)): None} if rng.random() < 0.1 else row)
        target_ids += rng.choice([new_rows, new_rows, 0, 3, -1])
    return rows


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
