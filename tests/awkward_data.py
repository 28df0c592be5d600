"""Small test tables with ties, skewed keys and malformed values.

All data is synthetic, including the deliberately mis-encoded text and malformed JSON.
"""

import csv
import datetime
import io
import json
import random

from homeledger import schema
from tests.support import make_extract_file, make_timestamp, make_feed_page, make_record

TEXTS = [
    None,
    "",
    " ",
    "\t",
    "\xa0",
    "NA",
    " NA",
    "nan",
    "#N/A N/A",
    "Unknown",
    "All",
    "#hash",
    "'",
    "\\",
    '\\"',
    '"',
    '""',
    'a "b", c',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    "\r",
    " padded　",
    ".,",
    "Peña",
    "PeÃ±a",
    "PeÃ\x83Â±a",
    "Ã",
    "í\xa0\x80",
    "東京",
    "\U0001f3e0",
    "～",
    "x" * 12_000,
]
NUMBERS = [
    None,
    "",
    " ",
    "nan",
    "inf",
    "Infinity",
    "1d",
    "2f",
    "0x10",
    "1_0",
    "(5)",
    "1e999",
    "-",
    ".",
    "1e",
    "٣",
    "0",
    "-0.0",
    "-3",
    "+4",
    "2.",
    ".5",
    "1e3",
    "$ 1,250",
    "\xa07\t",
    "5\n",
    "1 2",
    "9223372036854775808",
]
DATES = [
    None,
    "",
    " ",
    "NULL",
    "tbd",
    "2025",
    "2025-02-30",
    "2025-13-01",
    "0000-01-01",
    "25-1-1",
    "2025-03-05T00:00:00",
    "2025-3-5",
    "\t2025-03-05\xa0",
    "2024-02-29",
    "1582-10-10",
    "3/5/2025",
    " 03/05/2025 ",
    "2/30/2025",
    "3/5/25",
]
YES_NO = [None, "True", "FALSE", " true ", "yes", "1", "t"]
MONTHS = ["202503"] * 8 + ["202412", "202501", "202507"]
MONTHS += ["202513", "000001", "", " 202503", "2025/03", "März", "0202503"]
STATUSES = [
    "Closed",
    "SOLD",
    " closed\xa0",
    "Active",
    "active ",
    "Pending",
    "ActiveUnderContract",
    "Expired",
    None,
]
OFFICES = [
    "Acorn Realty",
    "ACORN  REALTY, Inc.",
    "Acorn Realt",
    "Acorn Real",
    "Acorn Rea1",
    "Acorn Realty LLC Inc",
    "Oak Co",
    "Oak Co LLC",
    "Oak Ca",
    "inc",
    "Elm Home",
    "Elm Hom",
    "Elm Homes",
    "Elm Hom\U0001f3e0",
    "Ash & Sons",
]
ADDRESSES = [
    "1 Main St.",
    "1  MAIN ST",
    "1 Main Street",
    *(f"{number} Side Road" for number in range(25)),
]
HOT_KEY = 7


def _random_edge_case_cell(rng: random.Random, field: str) -> str | None:
    if field in schema.DATE_FIELDS:
        return rng.choice(DATES)
    if field in schema.BOOLEAN_FIELDS:
        return rng.choice(YES_NO)
    return rng.choice(
        NUMBERS if field in schema.NUMERIC_FIELDS + schema.KEY_FIELDS else TEXTS
    )


def _make_row(rng: random.Random, key: int, pull_offset: float, sold: bool) -> dict:
    listing_date = datetime.date(2024, 10, 31) + datetime.timedelta(
        days=15 * rng.randrange(34)
    )
    contract_date = listing_date + datetime.timedelta(
        days=rng.choice([0, 1, 30, 31, 45])
    )
    close_date = contract_date + datetime.timedelta(days=rng.choice([0, 15, 30]))
    jitter = rng.choice([0, 0, 0.0001, 0.003, 0.01, 0.4])
    row = make_record(
        key,
        pull_offset,
        source_month=rng.choice(MONTHS),
        propertytype=rng.choice(
            ["Residential"] * 8 + ["ResidentialLease"] * 2 + ["residential"]
        ),
        propertysubtype=rng.choice(["Townhouse", "Townhouse", "Condominium"]),
        mlsstatus=rng.choice(STATUSES[:3] * 12 + STATUSES if sold else STATUSES),
        listingcontractdate=str(listing_date),
        purchasecontractdate=rng.choice([str(contract_date), str(contract_date), None]),
        closedate=str(close_date),
        contractstatuschangedate=str(close_date),
        closeprice=rng.choice(["800000", "$800,000.00", str(rng.uniform(4e5, 9e5))]),
        listprice=rng.choice(["790000", "800000.0", "810,000", None]),
        originallistprice=rng.choice(["800000", "850000"]),
        livingarea=rng.choice(["1200", "1600", "2000", str(rng.randrange(900, 2500))]),
        daysonmarket=str(rng.randrange(60)),
        bedroomstotal=rng.choice(["3", "3.5", "7"]),
        latitude=repr(34.1 + rng.uniform(-jitter, jitter)),
        longitude=repr(
            rng.choice([1] * 20 + [-1]) * (-118.2 + rng.uniform(-jitter, jitter))
        ),
        countyorparish=rng.choice(["Alder", "Alder", " Alder", "alder", "All"]),
        postalcode=rng.choice(["90001", "90001-1234", " 90002"]),
        unparsedaddress=rng.choice(ADDRESSES[:3] * 6 + ADDRESSES),
        listofficename=rng.choice(OFFICES),
        buyerofficename=rng.choice(OFFICES),
        **{
            field: rng.choice(["Ash", "Bay", "ash", None])
            for parts in schema.AGENT_NAMES.values()
            for field in parts
        },
    )
    edge_case_fields = rng.sample(
        schema.get_text_fields(list(schema.HISTORY_FIELDS)), 3
    )
    return row | {
        field: _random_edge_case_cell(rng, field) for field in edge_case_fields
    }


def _history(rng: random.Random, size: int, sold: bool) -> list[dict]:
    pull_offsets = [-20_200.25, -180, 0, 0.3, 1e-6, 90, 180, 180.00001]
    versions = {(rng.randrange(-5, 450), rng.choice(pull_offsets)) for _ in range(size)}
    versions |= {(HOT_KEY, rng.randrange(400) / 4) for _ in range(size // 3)}
    rows = [
        _make_row(rng, key, pull_offset, sold) for key, pull_offset in sorted(versions)
    ]
    rows += rng.choices(rows, k=size // 10) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _make_feed_record(rng: random.Random) -> dict:
    row = _make_row(rng, rng.randrange(12), 0, sold=True)
    row |= {
        name: rng.choice(["2025-03-01", "2025-3-31", "2025-04-01", row[name]])
        for name in schema.DATE_FIELDS
    }
    row |= {
        "listingkey": rng.choice(
            [str(row["listingkey"])] * 5 + [row["listingkey"], " 3 ", "x", None]
        )
    }
    row |= {
        "listprice": rng.choice([17021321.5, 3, "$5"]),
        "viewyn": rng.choice([True, False, "TRUE"]),
    }
    members = [
        (schema.FEED_NAMES[name], value)
        for name, value in row.items()
        if name in schema.FEED_NAMES
    ]
    members += [
        ("Media", [{"City": "nested", "value": []}]),
        ("Remarks", '": 1.5, "City": "inside a text"'),
    ]
    return dict(rng.sample(members, len(members) - 2))


def _make_pages(rng: random.Random) -> list[dict]:
    def make_body() -> str | None:
        records = [_make_feed_record(rng) for _ in range(rng.randrange(6))]
        non_objects = rng.choice(
            [
                [],
                [],
                [],
                [None],
                [5, json.dumps(_make_feed_record(rng)), [_make_feed_record(rng)], None],
            ]
        )
        next_link = rng.choice(
            [{}, {"@odata.nextLink": None}, *[{"@odata.nextLink": "more"}] * 3]
        )
        payload = rng.choice(
            [{"value": non_objects + records}] * 9
            + [{}, {"value": None}, {"value": "none"}, {"value": {}}]
        )
        text = json.dumps(
            payload | next_link,
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        malformed = [
            None,
            "",
            "null",
            "5",
            f"[{text}]",
            text[:-1],
            text[:-9],
            text + "x",
            text * 2,
            f"{text},{text}",
        ]
        return rng.choice(
            [text] * 30
            + [f"\n {text} \n", "{'value': []}", text + "}", text + "]}", *malformed]
        )

    pages = []
    for page_id in range(150):
        pull_id = rng.randrange(30)
        pull_fields = {
            "pull_id": pull_id,
            "feed_kind": ["sold", "sold", "listings", "listings", "other"][pull_id % 5],
        }
        page_fields = {
            "page_no": rng.choice([1, 1, 2, 2, 3, 2**31 - 1]),
            "pulled_at": make_timestamp(rng.randrange(2)),
        }
        pages.append(
            make_feed_page(
                page_id,
                make_body(),
                **pull_fields,
                **page_fields,
                http_status=rng.choice([200] * 12 + [500, None]),
            )
        )
    return pages


def _make_files(rng: random.Random) -> list[dict]:
    files = []
    for file_id in range(40):
        fields = rng.sample(schema.HISTORY_FIELDS, rng.choice([1, 60, 78, 82, 82]))
        fields += rng.sample(
            [*fields[:3], "standardstatus", "unitnumber", "file_id", "", "odd.`name`"],
            3,
        )
        header = [
            rng.choice(["{}", " {}\t"]).format(schema.FEED_NAMES.get(field, field))
            for field in fields
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows([[]] * rng.randrange(2) + [header])
        for key in range(rng.randrange(12)):
            row = _make_row(rng, key, 0, sold=True) | {
                "standardstatus": rng.choice(STATUSES),
                "unitnumber": "4B",
            }
            cells = [
                row.get(field, "x" if field not in schema.FEED_NAMES else None)
                for field in fields
            ]
            writer.writerow(
                rng.choice(
                    [cells] * 8
                    + [cells[:-1] + ["last"], cells[:-9], cells + [""], [], [""]]
                )
            )
        encoding = rng.choice(["UTF-8", "ISO-8859-1"])
        content = buffer.getvalue().encode(
            rng.choice(["utf-8", "utf-8-sig"]) if encoding == "UTF-8" else encoding,
            "replace",
        )
        content = rng.choice([content, content.rstrip(b"\r\n")])
        metadata = {
            "feed_kind": rng.choice(["sold", "listings"]),
            "source_month": rng.choice(MONTHS),
        }
        files.append(make_extract_file(file_id, content, encoding, **metadata))
    files += [
        make_extract_file(40 + i, content)
        for i, content in enumerate([b"", b"", b"\r\n\n", b"\xef\xbb\xbf"])
    ]
    files += [file | {"file_id": 50 + file["file_id"]} for file in files[:4]]
    return files + [files[5] | {"file_id": -1, "source_month": "202001"}]


def _make_rates(rng: random.Random) -> list[dict]:
    days = [
        datetime.date(2024, 11, 1) + datetime.timedelta(days=rng.randrange(420))
        for _ in range(50)
    ]
    rates = [
        (str(day), rng.choice(["6.1", "6.5", " 7 ", ".", "0", "-1", "$6"]))
        for day in days + days[:9]
    ]
    rates += [(day, "5.5") for day in DATES] + [("2026-02-10", None)]
    return [{"observation_date": day, "rate_text": rate} for day, rate in rates]


def _make_districts() -> list[dict]:
    def make_square(half_width: float, lon_offset: float = 0.0) -> list[dict]:
        corners = [(-1, -1), (1, -1), (1, 1), (-1, 1)]
        return [
            {"lon": -118.2 + lon_offset + half_width * x, "lat": 34.1 + half_width * y}
            for x, y in corners
        ]

    diamond = [
        {"lon": -118.2 + x, "lat": 34.1 + y}
        for x, y in [(-0.3, 0), (0, -0.3), (0.3, 0), (0, 0.3), (-0.3, 0)]
    ]
    shapes = [
        ("Unified", [make_square(0.3), make_square(0.005), make_square(0.001)]),
        ("Unified", [None, [None, {"lon": None, "lat": 1.0}, *make_square(0.002)], []]),
        ("High", [make_square(0.05), make_square(0.1, lon_offset=0.25)]),
        ("Elementary", [diamond]),
        ("Other", [make_square(50)]),
        ("High", [make_square(0.1), make_square(0.1)]),
        ("High", [make_square(1, lon_offset=40)]),
        ("Elementary", [make_square(1)[:2], make_square(1)[:1]]),
        ("Unified", None),
        ("Unified", []),
    ]
    return [
        {
            "district_id": 20 - i,
            "district_name": "Same Name",
            "district_level": level,
            "rings": rings,
        }
        for i, (level, rings) in enumerate(shapes)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "sold_history": _history(rng, 800, sold=True),
        "sold_pulls": [
            row
            for row in _history(rng, 200, sold=True)
            if row["source_month"] not in ("202501", "März")
        ],
        "listing_history": _history(rng, 800, sold=False),
        "listing_pulls": [
            row
            for row in _history(rng, 200, sold=False)
            if row["source_month"] not in ("202503", "")
        ],
        "feed_pages": _make_pages(rng),
        "extract_files": _make_files(rng),
        "mortgage_rates": _make_rates(rng),
        "school_districts": _make_districts(),
    }
    return tables | {
        "monthly_files": [
            file for file in tables["extract_files"] if file["text_encoding"] != "UTF-8"
        ]
    }
