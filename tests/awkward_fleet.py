"""A small fleet dataset covering boundary conditions and malformed input.

All data is synthetic, including the corrupted lines and the injected commands.
"""

import json
import math
import random
from datetime import UTC, datetime

from tests.building import START, at, make_northbound_pings, numbered, make_ping

EPOCH = int(START.timestamp())
MIDNIGHT_S = 16 * 3600
MIDNIGHT_AFTER_CLOCK_CHANGE_S = MIDNIGHT_S + 25 * 3600
EDGE_CASE_VINS = ["", " padded 2", 'a,"b"\\4', "ünï7", "lower-x", "😀1", "￿1"]
RANDOM_WALK_VINS = ["HOT9", "PREMIUM2", "PREMIUM3", "R4", "R5", *EDGE_CASE_VINS]
CODES = [
    None,
    [],
    [],
    ["P1"],
    ["P1", "P1", None, ""],
    ["P1", "P2", "U3"],
    ["b0001", "B0001 "],
]


def build_tables() -> dict[str, list[tuple]]:
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(7)
    return {
        "pings": _generate_pings(rng),
        "alpha_lines": numbered(
            [("unit.csv", line) for line in _generate_alpha_lines(rng)]
        ),
        "beta_pages": numbered(
            [
                (at(280_000 + rng.randrange(1_600)), 0, body)
                for body in _generate_beta_page_bodies(rng)
            ]
        ),
        "vehicle_entries": _build_vehicle_entries(),
        "vehicles": _build_vehicles(),
        "vin_lines": numbered(_VIN_LINES),
        "notice_lines": numbered(_NOTICE_LINES),
        "city_lines": numbered(_build_city_lines()),
        "areas": _AREAS,
        "console_lines": numbered(
            [(at(seconds), line) for seconds, line in _CONSOLE_COMMANDS]
        ),
        "route_plans": numbered(_build_travel_plans()),
        "inspections": numbered(
            [
                (
                    vin,
                    at(86_400 * rng.choice([0, 5, 15])),
                    rng.choice([True, False, None]),
                )
                for vin in RANDOM_WALK_VINS * 3
            ]
        ),
    }


def _generate_pings(rng: random.Random) -> list[tuple]:
    rows = [
        row
        for vin in RANDOM_WALK_VINS
        for row in _generate_random_walk(rng, vin, 600 if vin == "HOT9" else 45)
    ]
    rows += make_northbound_pings("PREMIUM2", MIDNIGHT_S - 900, 60, 30)
    rows += make_northbound_pings(
        "PREMIUM3", MIDNIGHT_AFTER_CLOCK_CHANGE_S - 600, 45, 40
    )
    for vin, offset_m in [
        ("CONVOY1", 0),
        ("CONVOY2", 0),
        ("CONVOY3", 200),
        ("CONVOY4", 1_300),
    ]:
        rows += make_northbound_pings(vin, 7_200, 30, 33, offset_m)
    rows += [
        make_ping("CRASH1", 0, 35.0, -85.0, ["P9"]),
        make_ping("CRASH1", 240, 35.02, -85.0, ["B0001", "P1"]),
        make_ping("CRASH1", 300, 35.03, -85.0, []),
        make_ping("CRASH1", 330, 36.5, -85.0, ["B0001"]),
        make_ping("WITNESS6", 120, 35.021, -85.0),
        make_ping("WITNESS6", 360.000001, 35.02, -85.0),
        make_ping("DATELINE1", 50, 10.0, 179.999, ["B0001"]),
        make_ping("DATELINE2", 60, 10.0, -180.0),
        make_ping("POLE1", 50, 90.0, 0.0, [None, "B0001"], delay=4_000),
        make_ping("POLE2", 60, 89.995, 120.0),
        make_ping("OUTVOTED5", 10, codes=[]),
        make_ping("OUTVOTED5", 10, codes=["B0001"], delay=400),
        make_ping("NOWHERE3", 10, math.nan, math.inf, ["B0001"]),
        ("TIMELESS1", at(70), None, 35.5, -85.5, 2**40, ["B0001"]),
        (
            "R4",
            at(80),
            datetime(1969, 12, 31, 23, 59, 52, 5, tzinfo=UTC),
            35.0,
            -85.0,
            0,
            None,
        ),
        ("R5", at(90), datetime(2110, 1, 1, tzinfo=UTC), -35.0, 95.0, None, ["P1"]),
    ]
    # Journal numbers only roughly follow arrival order, start below zero and have large gaps.
    rows.sort(key=lambda row: row[1].timestamp() + rng.uniform(-30, 30))
    rows = [((index - 100) * 10**15, *row) for index, row in enumerate(rows)]
    rows += rng.sample(rows, 60) + [rows[500]] * 150
    rng.shuffle(rows)
    return rows


def _generate_random_walk(rng: random.Random, vin: str, count: int) -> list[tuple]:
    """Generate pings whose gaps, delays and positions often fall exactly on a threshold or boundary."""
    rows = []
    seconds = rng.choice([0, 42_000])
    latitude = 35.0
    longitude = -85.0
    for _ in range(count):
        seconds += rng.choice(
            [0, 0.5, 15, 15, 30, 30, 30, 60, 225, 240, 299.5, 300, 600, 600.5]
        )
        latitude += rng.choice([0, 0, 0, 0, 1, -1, 8, -8]) / 128
        longitude += rng.choice([0, 0, 0, 0, 0, 0, 1, -1]) / 512
        position = rng.choice(
            [(latitude, longitude)] * 20 + [(0.0, 0.0), (None, 1.0), (91.0, 1.0)]
        )
        delay = rng.choice([0, 1, 1, 1, 1, 5, 20, 20, 20.000001, -0.000001, 900])
        rows.append(make_ping(vin, seconds, *position, rng.choice(CODES), delay))
    return rows


def _generate_feed_pings(rng: random.Random, count: int) -> list[tuple]:
    """Generate pings for three vehicles shared by both feeds, often late or with duplicate timestamps."""
    pings = []
    for step in range(count):
        seconds = EPOCH + 10 * step + rng.choice([0, 0, 0, -20, -30, -60])
        latitude = 35 + step * rng.choice([0.003, 0.0032])
        pings.append(
            (rng.choice(["HOT9", "HOT9", "R4", "FEED8"]), latitude, -85.0, seconds)
        )
    return pings


def _generate_alpha_lines(rng: random.Random) -> list[str]:
    return [",".join(map(str, row)) for row in _generate_feed_pings(rng, 90)] + [
        "",
        "vin,latitude,longitude,time",
        "A,1,2",
        " ,1,2,3",
        "A,39.,2,3",
        "A,.5,2,3",
        "A,NaN,2,3",
        "A,1d,2,3",
        "A,١,2,3",
        "A,90.0000001,2,3",
        "A,1,2,",
        "A,1,2,-1",
        "A,1,2,4000000000.001",
        "A,1,2,1e999",
        "A,1,2,3 ",
        "A,-90,+180,4e9",
        "A,0,-0,0",
        "B,1,2,1e-300",
        " B\t, 1.5 ,\t-2 , 1.730548800E9 \r",
        'C"\\,1,2,1730548800.0000006,more,fields',
        "C,1,2,1730548800.0000004\n",
        "C,3,4,1730548800.0000004",
        f"TIED,1,1,{EPOCH}",
        f"NEWER,1,1,{EPOCH}",
    ]


def _generate_beta_page_bodies(rng: random.Random) -> list[str | None]:
    def make_record(sequence: object, **overrides: object) -> dict:
        defaults = {
            "vin": "E",
            "latitude": 1,
            "longitude": 2.5,
            "time": EPOCH,
            "sequence": sequence,
        }
        return defaults | overrides

    records = [
        make_record(
            3 * n // 2,
            vin=vin,
            latitude=lat,
            longitude=lon,
            time=time,
            obd_codes=rng.choice(CODES),
        )
        for n, (vin, lat, lon, time) in enumerate(_generate_feed_pings(rng, 450))
    ]
    pages = [records[start : start + 40] for start in range(0, len(records), 30)]
    pages.insert(2, [make_record(900, vin="R4", time=EPOCH + 50, obd_codes=["B0001"])])
    pages += [
        [],
        [
            make_record(901, vin="R4", latitude=36, longitude=-85, obd_codes=["B0001"]),
            records[3],
        ],
        [
            1,
            "text",
            None,
            [make_record(902)],
            json.dumps(make_record(903)),
            {},
            make_record(904, vin=" "),
        ],
        [
            make_record(905, vin=7),
            make_record(906, vin=""),
            make_record(907, latitude="1"),
        ],
        [
            make_record(908, longitude=True),
            make_record(909, time=str(EPOCH)),
            make_record(910, time=EPOCH * 1000),
        ],
        [
            make_record(-1),
            make_record(5.0),
            make_record("5"),
            make_record(None),
            make_record(2**63),
            make_record(2**63 - 1),
        ],
        [
            make_record(911, obd_codes=["P1", 2]),
            make_record(912, obd_codes="P1"),
            make_record(913, obd_codes=[None]),
        ],
        [
            make_record(914, vin="TIED", unit={"vin": "other"}),
            make_record(915, time=1.7e9 + 0.25),
        ],
    ]
    valid_body = json.dumps([make_record(950)])
    malformed_bodies = [
        None,
        "",
        "null",
        valid_body[:-1],
        valid_body + "x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        "{}",
        "<html>",
    ]
    return [
        json.dumps(page, indent=rng.choice([None, 1])) for page in pages
    ] + malformed_bodies


def _build_vehicle_entries() -> list[tuple]:
    def make_json(
        latitude: object = 36.0, longitude: object = -82, **fields: object
    ) -> str:
        return json.dumps({"latitude": latitude, "longitude": longitude, **fields})

    return [
        (
            "HOT9",
            make_json(
                time=EPOCH - 5,
                sequence=2**40,
                status="SELECTED",
                obd_codes=["P1", None],
            ),
        ),
        (
            "R4",
            make_json(35, -84, time=1.7e9, status="CRASHED", note="towed and parked"),
        ),
        ("R5", make_json(37.0, -80.0, status="SPEEDING", sequence=0, vin="other")),
        ("PREMIUM2", make_json(37.000001, status="", note='"ü"\n\\')),
        (
            "PREMIUM3",
            make_json("36", status=None, time=-1, sequence=1.5, obd_codes=[1]),
        ),
        ("CRASH1", make_json(91, status="crashed", note=7, time="1")),
        ("TIED", make_json(time=EPOCH, status=" ")),
        ("NEWER", make_json(0, 0, time=EPOCH + 0.000001, obd_codes=[])),
        ("", make_json(34, -89)),
        ("CUT", make_json()[:-1]),
        ("TRAILING", make_json() + "}"),
        ("LIST", f"[{make_json()}]"),
        ("BLANK", ""),
    ]


def _build_vehicles() -> list[tuple]:
    return [
        ("HOT9", 2015, "Mercedes-Benz\t", "Hauler"),
        ("PREMIUM2", 2015, "MERCEDES-BENZ", "HAULER "),
        ("PREMIUM3", None, " mercedes-benz", None),
        ("R4", 2010, "ØRSTED", "Big  Van"),
        ("R5", 2010, None, "Van"),
        ("CRASH1", 2010, "ørsted", "big  van"),
        ("NEWER", 2010, "Ørsted", "big  van"),
        ("IDLE", 2010, "Ørsted", "big van"),
        ("", 7, "", ""),
    ]


def _build_city_lines() -> list[str]:
    ring = [f"Ring{n},40 {n} 0,-80 0 0,Ring{(n + 1) % 12}" for n in range(12)]
    chain = [f"Chain{n},41 {n} 0,-80 0 0,Chain{n + 1},Ring{n}" for n in range(5)]
    return [
        "name,latitude,longitude",
        "",
        "Mill,1 0 0,1 0 0,Gone",
        "Mill, 35 0 0 ,-85\t0  0, North ,North,,Mill,Unknown,Twin",
        "Mill,35 0,-85 0 0",
        "Twin,34 59 60,-85 0 0,Mill,Chain0",
        "Aaa,35 0 0,-85 0 0",
        "North,35 30 0,-85 0 0,Mill,Östlich",
        "Östlich,35 30 0,-84 30 0.5,Mill",
        "Zero,-0 30 0,+0 30 0",
        "Date Line,10 0 0,-179 59 0,Zero",
        "Too Far,90 0 1,0 0 0",
        ",1 0 0,1 0 0",
        "Wordy,1 0 x,1 0 0",
        *ring,
        *chain,
    ]


def _build_travel_plans() -> list[tuple]:
    return [
        ("PREMIUM2", "Mill", "North", 67.0, at(MIDNIGHT_S - 900)),
        ("PREMIUM2", "Mill", "North", 200.0, at(MIDNIGHT_S - 1_800)),
        ("PREMIUM2", "Mill", "Mill", 60.0, at(MIDNIGHT_S - 1_800.000001)),
        ("PREMIUM3", "Mill", "Twin", 1.0, at(MIDNIGHT_AFTER_CLOCK_CHANGE_S - 600)),
        *[("HOT9", "North", "Mill", 30.0, at(1_000 * n)) for n in range(9)],
        ("HOT9", "Östlich", "Ring7", 55.0, at(200_000)),
        ("R4", "Ring3", "Ring2", 55.0, at(200_000)),
        ("R4", "Twin", "Aaa", 55.0, at(200_000)),
        (None, "Ring0", "Mill", 50.0, at(200_000)),
        ("R5", "MILL", None, 50.0, at(0)),
        ("R5", "Mill", "North", math.nan, at(10**8)),
        ("R5", "Mill", "North", 0.0, at(-EPOCH)),
        ("R5", "Mill", "North", 50.0, None),
        ("", "Date Line", "Zero", 200.0, at(0)),
    ]


_AREAS = [
    ("Home", 34.9375, 35.0625, -85.5, -84.5),
    ("North of home", 35.0625, 35.25, -85.5, -84.5),
    ("Annex", 34.75, 35.0, -85.0, -84.0),
    ("Corner", 35.25, 36.0, -84.5, -84.0),
    ("Gulf", -20.0, 20.0, -30.0, 180.0),
    ("Flat", 35.0, 35.0, -86.0, -84.0),
    ("Inverted", 36.0, 34.0, -86.0, -84.0),
    ("Off the globe", 30.0, 95.0, -90.0, -80.0),
    ("Unmeasured", 30.0, math.nan, -90.0, -80.0),
]

_VIN_LINES = [
    "vin,year,make,model",
    "",
    "R4,2010,ØRSTED,Big  Van\r",
    "R5, 2010 ,,Van",
    "NEW,2001,a,b",
    "NEW,0002002,,",
    "NEW,2003,a,b,c",
    "NEW,+2004,a,b",
    "LONG,1234567890,a,b",
    " ,2001,a,b",
]

_NOTICE_LINES = [
    "Notice Num, Year, Make, Model, Note",
    "1, 2015, mercedes-benz, hauler,  Check brakes, then tyres ",
    "1, 2015, mercedes-benz, hauler,  Check brakes, then tyres ",
    "1,02010,ØRSTED,BIG  VAN,",
    '12345,2010,Ørsted,big  van,100% "urgent"\nsecond line',
    "3,2010,Orsted,big van,no such make",
    "4,2010-2012,Ørsted,big van,a range",
    "5,2010,Ørsted,big van",
    "6,7,,,nameless",
]

_CONSOLE_COMMANDS = [
    (3_000, "select latitude between 34 and 36"),
    (240, "  DESELECT\tlatitude>=35.02 AND longitude = -85 "),
    (240, "select latitude = 35.02"),
    (7_440, "deselect longitude <> 0"),
    (7_440, "Select latitude > 3.5E1 and longitude Between -86 and -84"),
    (45_000, "select latitude != +35"),
    (50_000, "deselect status = 'SELECTED' and latitude < 35.5"),
    (50_000, "select note = 'towed and parked'"),
    (50_000, "deselect status != '' and sequence between 0 and 0.5"),
    (50_000, "select vin between 'A' and 'D'"),
    (0, f"query time > {EPOCH}"),
    (0, "query note < 'latitude > 1 and ü'"),
    (0, "query latitude between 37 and 35"),
    (0, "query status=' '"),
    (0, "query Latitude > 1"),
    (0, "query latitude > 1 or latitude < 1"),
    (0, "query latitude > '1'"),
    (0, "query vin = 1"),
    (0, "query latitude == 1"),
    (0, "select latitude > 1 and"),
    (0, "select vin = 'a''; drop table vehicles --'"),
    (0, "selectlatitude > 1"),
    (0, ""),
]
