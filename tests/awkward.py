"""Small synthetic test tables with ties, blanks, duplicates, skewed keys and extreme values."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tableferry.schemas import RECORD_TABLE_SCHEMAS

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "  x ",
        "NULL",
        "null",
        "\\N",
        "\\",
        "\\\\n",
        "ends in \\",
        "'",
        '"',
        '""',
        '"q"',
        "#hash",
    ),
    *(
        'a"b,\nc',
        "\r",
        "\r\n",
        "\t",
        "\x00",
        "a\x00b",
        "\x1a",
        "\ufeffbom",
        "\u2028\x85",
        "\xa0",
        "é",
        "e\u0301",
    ),
    *("𠮷🙂", "\uffff", "'),(1,2,NULL);", "0x00", "-- Dump completed", "x" * 30_000),
]
EDGE_CASE_BYTES = [None, b"", b"\x00", b"\x00\xff", b"NULL", bytes(range(256)) * 40]
EDGE_CASE_DOUBLES = [
    None,
    0.0,
    -0.0,
    0.1,
    5e-324,
    1e-300,
    1.7976931348623157e308,
    2e23,
    float("inf"),
    float("nan"),
]

# Includes nonexistent and ambiguous times at New York's DST transitions, and pre-Gregorian dates.
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1582, 10, 10),
    datetime.min,
    datetime.max,
]
EDGE_CASE_DATES = [
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1900, 1, 1),
    date(9999, 12, 31),
]

_DATABASES = ["hot", "hot", "hot", "Hot", "a/b", "倉庫", " padded", "lone"]
_NAMES = [
    "image_body",
    "image-body",
    "image𠮷body",
    "Image_Body",
    "site_user",
    "message_body",
    " t",
    "t ",
    "\t",
    "é",
]
_TABLES = [*_NAMES, *(f"t{i}" for i in range(40))]
_CATEGORIES = [
    "DUMP_COUNT",
    "DUMP_DATA",
    "UPLOAD_DATA",
    "IMPORT_DATA",
    "IMPORT_DATA",
    "import_data",
]
_MESSAGES = [
    None,
    "",
    "n - 7",
    "n - 007",
    "n - 5 - 1",
    "n - 7\n",
    "n -7",
    "n - " + "9" * 18,
    "n - " + "9" * 19,
]
_ERRORS = [
    None,
    "",
    "\nfirst line empty",
    "lost\nat row 1",
    "lost\r\nat row 2",
    "lost",
    "𠮷" * 1000,
    "x" * 1001,
]
_SECONDS = [0, 0, 1, 30, 61, 600, 601, 1200, 3600, 86_400, 86_401, 400_000]

_USER_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        **dict.fromkeys(["login", "display_name", "note"], pa.string()),
        "balance": pa.decimal128(12, 2),
        "born": pa.date32(),
        "is_active": pa.bool_(),
        "updated": pa.timestamp("us"),
    }
)
_SCHEMAS = {
    **{name: to_arrow_schema(schema) for name, schema in RECORD_TABLE_SCHEMAS.items()},
    "site_user": _USER_SCHEMA,
    "site_user_copy": _USER_SCHEMA,
    "attachment_body": pa.schema(
        {
            **dict.fromkeys(["attachment_id", "user_id"], pa.int64()),
            **dict.fromkeys(["file_name", "mime_type"], pa.string()),
            "body": pa.binary(),
            "created": pa.timestamp("us"),
        }
    ),
    "ledger_entry": pa.schema(
        {
            **dict.fromkeys(["entry_no", "user_id"], pa.int64()),
            "booked": pa.timestamp("us"),
            "amount": pa.decimal128(18, 4),
            "rate": pa.float64(),
            "quantity": pa.int32(),
            "memo": pa.string(),
        }
    ),
}


def write_edge_case_tables(output_dir, seed=7, empty=False):
    """Write all record and user tables to ``output_dir`` as Parquet and return its path."""
    rng = random.Random(seed)
    for name, rows in {
        **_generate_record_tables(rng),
        **_generate_user_tables(rng),
    }.items():
        schema = _SCHEMAS[name]
        rng.shuffle(rows)
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_record_tables(rng):
    choice = rng.choice

    def sample_distinct_keys(n_draws):
        return sorted({(choice(_DATABASES), choice(_TABLES)) for _ in range(n_draws)})

    def sample_key():
        return choice([*_DATABASES, "unheard of"]), choice([*_TABLES, "", "  "])

    def sample_timestamp():
        return datetime(2025, 3, 9, 1, 50) + timedelta(
            seconds=choice(_SECONDS), microseconds=choice([0, 0, 0, 1, 999_999])
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 50

    registered_keys = [
        *sample_distinct_keys(220),
        ("hot", ""),
        ("  ", "t1"),
        ("hot", "n" * 256),
        ("single", "t1"),
    ]
    counts = [0, 0, 1, 7, 7, 7, 100, 12_345, -3, 2**33]
    status = [
        (3 * n, *key, *rng.choices("YNy", [8, 14, 1], k=9), choice(counts))
        for n, key in enumerate(registered_keys)
    ]

    log_keys = [(*sample_key(), choice(_CATEGORIES)) for _ in range(5000)] + [
        ("single", "t1", "IMPORT_DATA")
    ] * 9
    log = [
        (
            sample_timestamp(),
            *key,
            choice(["START", "END"] * 5 + ["NOTE", "end"]),
            choice(_MESSAGES),
        )
        for key in log_keys
    ]
    log += [
        (
            sample_timestamp(),
            "hot",
            "t1",
            "IMPORT_DATA",
            choice(["START"] * 99 + ["END"]),
            None,
        )
        for _ in range(2500)
    ]

    update_keys = [sample_key() for _ in range(900)] + [registered_keys[0]] * 1500
    flag_values = ["", None, "Y", "N", "y", " "]
    updates = [
        (
            seq,
            *key,
            *rng.choices(flag_values, [200, 100, 9, 9, 1, 1], k=9),
            choice([None] * 20 + counts),
        )
        for seq, key in enumerate(update_keys, -50)
    ]

    commands = ["dump", "upload", "import", "import", "count", "Import"]
    exits = [
        (
            n,
            sample_timestamp(),
            *sample_key(),
            choice(commands),
            choice([0, 0, 1, -9, None]),
            choice(_ERRORS),
        )
        for n in range(1500)
    ]

    def sample_referenced_tables():
        return choice(
            [
                None,
                [],
                *(
                    [choice([*_TABLES, None, "unlisted"]) for _ in range(n)]
                    for n in (1, 1, 2, 3)
                ),
            ]
        )

    catalog_keys = [
        *sample_distinct_keys(260),
        *((database, table) for database in ("fresh", "a", "ho") for table in _NAMES),
    ]
    catalog = [
        (
            *key,
            choice(["BASE TABLE", "VIEW"]),
            None,
            choice([None, 5]),
            choice([None, 0, 4096]),
            None,
            None,
            sample_referenced_tables(),
        )
        for key in catalog_keys
    ]

    paths = [
        f"{database}/{table}.sql.gz" for database, table in sample_distinct_keys(300)
    ] + ["fresh", "hot/t1.sql.gz.tmp"]
    files = [
        (
            path,
            store,
            choice([0, 20, 20, 999]),
            choice([None, "aa", "aa", "AA"]),
            sample_timestamp(),
        )
        for path in paths
        for store in rng.sample(["local", "bucket", "Bucket"], choice([1, 2, 3]))
    ]

    texts = [
        "",
        "INSERT INTO `t` VALUES (1);",
        " INSERT INTO",
        "-- Dump completed on",
        "-- Dump completed",
        "倉",
    ]
    line_sequences = [[1], [1, 2, 3], [1, 2, 3], [2, 3], [1, 3], [0, 1, 3]]
    lines = [
        (path, line_number, choice(texts))
        for path in paths
        for line_number in choice(line_sequences)
    ]

    return {
        "migration_status": status,
        "migration_log": [(2 * n, *row) for n, row in enumerate(add_duplicates(log))],
        "status_updates": add_duplicates(updates),
        "command_exits": add_duplicates(exits),
        "source_catalog": catalog,
        "target_databases": [
            (name, "latin1", "latin1_bin") for name in ("hot", "ho", "FRESH", "other")
        ],
        "dump_files": add_duplicates(files),
        "dump_lines": add_duplicates(lines),
        "mixed_dump_lines": [],
    }


def _generate_user_tables(rng):
    choice = rng.choice
    user_ids = [-(2**63), 2**63 - 1, *range(-230, 420, 3)]
    logins = ["ann", "ANN", "Ann  ", " ann", "ann\t", "É", "é", "İ", "i", "", "  "]
    balances = [None, *map(Decimal, ["0.00", "-0.05", "0.50", "9999999999.99"])]
    amounts = [None, *map(Decimal, ["0.0000", "0.0001", "-99999999999999.9999"])]

    def generate_user(user_id):
        login = choice([*logins, *[f"user{user_id}"] * 9])
        return (
            user_id,
            login,
            choice(EDGE_CASE_STRINGS),
            choice(EDGE_CASE_STRINGS),
            choice(balances),
            choice(EDGE_CASE_DATES),
            choice([None, True, False]),
            choice(EDGE_CASE_TIMESTAMPS),
        )

    users = [generate_user(user_id) for user_id in user_ids]

    def corrupt_row(row):
        return tuple(
            choice([old, old, old, new])
            for old, new in zip(row, generate_user(row[0]), strict=True)
        )

    user_copies = [
        row if row[0] > 100 else corrupt_row(row) for row in users[:40] + users[50:]
    ] + [generate_user(1000), generate_user(-1)]
    owner_ids = [None, 1000, 999_999, *user_ids]
    ledger = [
        (
            2**62 + choice([0, n]),
            choice(owner_ids),
            choice(EDGE_CASE_TIMESTAMPS),
            choice(amounts),
            choice(EDGE_CASE_DOUBLES),
            choice([None, -1]),
            choice(EDGE_CASE_STRINGS),
        )
        for n in range(400)
    ]
    return {
        "site_user": users,
        "site_user_copy": user_copies,
        "attachment_body": [
            (
                n,
                choice(owner_ids),
                choice(EDGE_CASE_STRINGS),
                None,
                choice(EDGE_CASE_BYTES),
                EDGE_CASE_TIMESTAMPS[1],
            )
            for n in range(150)
        ],
        "ledger_entry": ledger
        + ledger[:30]
        + [(5, None, None, None, None, None, None)] * 3,
    }
