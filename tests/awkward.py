"""Edge-case rows for the input tables, appended to the sample data.

All values are synthetic test data, including the malformed JSON and the URL with a password.
"""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickmill.functions.clock import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from tests.events import MORNING_EVENTS, TEN_AM, Event, utc_from_epoch, random_feed
from tests.frames import make_arrow_table

EDGE_CASE_EPOCHS = [
    -(2**63),
    MIN_EPOCH_SECONDS - 1,
    MIN_EPOCH_SECONDS,
    -1801,
    -1,
    0,
    MAX_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS + 1,
]

# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_STRINGS = ["", " ", "null", "a|b", 'quote " \\ \n', "～", "\U0001f6d2"]

EDGE_CASE_URIS = [
    "https://someone:made-up@Shop.example.com:8443/a?b#c",
    "//shop.example.com",
    "https://[::1]/a",
    "https://shop_1.example.com/",
    "https://shop.example.com/%zz",
    "https://shop.example.com/café",
    "?only=query",
    "https://shop.example.com/" + "long/" * 2_000,
]

RECORD = (
    '{"user_id":"u","event_date":1704103200,"action":"click","uri":"x","event_id":"e"}'
)

LINES = [
    RECORD,
    RECORD,
    f"  {RECORD}\t\r",
    RECORD[:-1],
    RECORD[:30],
    "",
    " \t ",
    "{}",
    "7",
    "null",
    '"text"',
    "no JSON",
    "{'user_id':'single quotes'}",
    '{"User_Id":"miscased","extra":{"user_id":"nested"},"tags":[1]}',
    '{"user_id":7,"platform":true,"uri":{"a":[1,2]},"action":"caf\\u00e9\\n"}',
    '{"event_date":"1704103200","file_index":2147483648,"user_id":"kept"}',
    '{"event_date":1.5,"file_index":1e2,"generation_time":"yesterday","user_id":"kept"}',
    '{"event_date":9223372036854775807,"user_id":"u","action":"click"}',
    '{"event_date":[1],"file_index":{"a":1},"generation_time":1704103200,"user_id":"kept"}',
    '{"generation_time":"2024-01-01T10:00:00.123456+05:30","user_id":null}',
]

FILE_PATHS = [
    "/landing/edge/events_batch_9000.json/part 1 100%+=é.json",
    "/landing/edge/events_batch_9000.json/_looks_hidden.json",
    "/landing/edge/../[outside]*.json",
    "no_folder.json",
]

BODIES = [
    "",
    " \r\n",
    "[]",
    "{}",
    f"[\r\n{RECORD},\r\n{RECORD}\r\n]",
    f"[{RECORD},\n{RECORD[:30]}",
    f"{RECORD}\n{RECORD}\n",
    f'[{RECORD},\n{{"event_date":"quoted","user_id":"kept"}},\n{RECORD}]',
]

ENTRY_NAMES = [
    "events_batch_0007.json/",
    "old_events_batch_7.json",
    "events_batch_9000",
    "events_batch_999999999999999999.json/",
    "events_batch_1234567890123456789.json/",
    "events_batch_0008_copy.json/",
    "events_batch_0009.json.bak",
    "EVENTS_BATCH_0010.json/",
    "events_batch_-3.json/",
    "events_batch_١٢.json/",
    "events_batch_.json/",
]

EXTRA_ROWS = {
    "delivered_events": [
        *MORNING_EVENTS,
        *random_feed(seed=1),
        Event(None, None, None, None, None, None, None, None, "no_folder"),
        *(
            Event(event_date=epoch, generation_time=utc_from_epoch(TEN_AM))
            for epoch in [*EDGE_CASE_EPOCHS, 2**63 - 1]
        ),
        Event(event_date=TEN_AM * 1_000, file_index=-3),
        Event(event_id="before 1970", generation_time=utc_from_epoch(-0.5)),
        *(
            Event(text, text, TEN_AM, "pageview", text, "same id")
            for text in EDGE_CASE_STRINGS
        ),
        *(Event("tied", text, event_id="tied") for text in EDGE_CASE_STRINGS[-2:]),
        *(Event(uri=uri, action="add_to_cart") for uri in EDGE_CASE_URIS),
        # Different field values that concatenate to the same string, so they count as duplicates.
        Event("b|c", event_id="a", file_index=1),
        Event("c", event_id="a|b", file_index=2),
    ],
    "landing_lines": [
        *(
            (path, line_no, line)
            for path in FILE_PATHS
            for line_no, line in enumerate(LINES, 1)
        ),
        ("/landing/edge/events_batch_9001.json/only_blank.json", 1, " "),
    ],
    "landing_documents": [
        (f"/landing/upload/_{n} %.json", body) for n, body in enumerate(BODIES)
    ],
    "landing_entries": [
        *(
            (f"/landing/odd/{name}", "/landing/odd/", name, 0, None)
            for name in ENTRY_NAMES
        ),
        ("/landing/bare/notes.txt", "/landing/bare/", "notes.txt", 5, None),
    ],
    "group_members": [
        ("looped", "reader", "loop"),
        ("loop", "group", "loop"),
        # A group must not inherit privileges from a reader with the same name.
        ("loop", "reader", "senior_analysts"),
        ("loop", "service", "senior_analysts"),
        ("", "reader", "senior_analysts "),
    ],
    "dashboard_requests": [
        (-1, None, datetime(1969, 12, 31, 23, 59, 59, 500_000), None, None, "web"),
        (-2, "loop", datetime(2024, 4, 1), date(1, 1, 1), True, None),
        (-3, "looped", datetime(2024, 1, 4), date(2024, 1, 1), True, ""),
        (-4, "", datetime(9999, 12, 31), None, True, "unknown"),
    ],
    # Erasing the first user restores another user's event that was dropped as a duplicate.
    "erasure_requests": [
        (-i, user, None) for i, user in enumerate(["b|c", "U1", "U1", "", None], 1)
    ],
}


def write_tables(sample_dir: Path, output_dir: Path) -> None:
    """Copy the input tables from `sample_dir` to `output_dir`, appending the edge-case rows."""
    for name, rows in EXTRA_ROWS.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        extended = pa.concat_tables([table, make_arrow_table(table.schema, rows)])
        pq.write_table(extended, output_dir / f"{name}.parquet")
