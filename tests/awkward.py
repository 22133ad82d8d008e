"""Small synthetic edge-case tables with many ties, nulls, duplicates and extreme values."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.support import DAY, NOON_MS

MINUTE_MS = 60_000
NAMES = [
    "Ada",
    "ADA",
    "Ada ",
    "Adb",
    "Ad",
    "Zoé",
    "Zoé",
    "𝄞",
    "￮",
    "Ada feat. Bo",
    "Bo",
    "",
    " ",
    None,
]
TITLES = [
    "One",
    " One",
    "One ",
    "one",
    "\tOne",
    "Two",
    "Three",
    "𝄞",
    "￮",
    "Nobody's",
    "",
    "  ",
    None,
]
USER_ID_STRINGS = [
    "1",
    "01",
    " 1 ",
    "2",
    "3",
    "4",
    "5",
    "-6",
    "5000000000",
    "\t2",
    "2.0",
    "9" * 20,
    "",
    "undefined",
    None,
]
PAGES = (
    ["NextSong"] * 8
    + ["Advert", "Upgrade", "ConfirmUpgrade"] * 2
    + ["Home", "Error", "nextsong", "(end)", None]
)
AUTH_STATUSES = ["Logged In"] * 5 + [
    "Logged Out",
    "logged in",
    "𝄞 the session has expired on this device",
    None,
]
LOCATIONS = ["Oslo", "oslo", "Lima", "Unknown", "", "  ", "\t", None]
COORDINATE_STRINGS = [
    "10.5",
    " 10.5 ",
    "10.6",
    "9",
    "-9999",
    "1e1",
    "NaN",
    "1d",
    "12,5",
    "\t1",
    "",
    " ",
    None,
]
LEVELS = ["free", "free", "paid", "Paid", "all", None]
ARTIST_IDS = ["A1", "A2", "A3", "A4", "A5", "A6", "a1", "A𝄞", "A￮", "A7", "A8", "A9"]
SONG_IDS = ["S1", "S2", "S3", "S4", "S5", "S𝄞", "S￮", None]
DURATIONS = [120.0, 120.0, 3600.0, 7200.5, 0.0, -1.0, float("inf"), None]
EDGE_CASE_TIMESTAMPS = [
    None,
    None,
    0,
    -1,
    -1001,
    1_541_246_400,
    1_900_000_000_000,
    253_402_300_800_000,
    2**63 - 1,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RecordGenerator(seed)
    events = [generator.event() for _ in range(500)]
    events += [
        {**row, "file_date": row["file_date"] + timedelta(days=2), "level": "paid"}
        for row in events[:40]
    ]
    events += events[40:70] + [{**events[0], "page": "CloseAccount", "userid": " 2 "}]
    plays = [
        generator.play(generator.instant(-generator.one([1, 2, 3, 9, 10, 24, 40])))
        for _ in range(300)
    ]
    plays += [
        {**generator.play(row["ts"]), "session_id": row["sessionid"]}
        for row in events[:60]
    ]
    timestamps = {row["unix_ts"] for row in plays[::2]} - {None}
    return {
        "stg_log": events,
        "stg_song": [generator.delivered_record() for _ in range(70)],
        "song_play_tbl": plays + plays[:20],
        "user_tbl": [generator.user(user_id) for user_id in (1, 2, 3, 8)],
        "song_tbl": [generator.song() for _ in range(25)],
        "artist_tbl": [
            generator.artist(artist_id) for artist_id in [*ARTIST_IDS[:9], "A0"]
        ],
        "time_tbl": [generator.time(unix_ts) for unix_ts in sorted(timestamps)],
        "log_lines": [generator.line(line_id) for line_id in range(120)],
        "song_files": [generator.file(file_id) for file_id in range(60)],
        "quality_rules": [generator.rule(rule_id) for rule_id in range(20)],
    }


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.one = self.random.choice

    def instant(self, day_offset: int) -> int | None:
        if self.random.random() < 0.06:
            return self.one(EDGE_CASE_TIMESTAMPS)
        midnight_ms = NOON_MS + (day_offset * 24 + 12) * 60 * MINUTE_MS
        return (
            midnight_ms
            + self.one([-90, -60, -30, 0, 30]) * MINUTE_MS
            + self.one([0, 0, 1])
        )

    def event(self) -> dict:
        day_offset = self.one([0, 0, 1, 2, 3, 5, 8, 9, 12])
        return {
            "ts": self.instant(day_offset - self.one([0, 0, 1, 3])),
            "sessionid": self.one([1, 2, 3, 4, 5, None]),
            "page": self.one(PAGES),
            "artist": self.one(NAMES),
            "song": self.one([*TITLES, "In no catalog"]),
            "userid": self.one(USER_ID_STRINGS),
            "level": self.one(LEVELS),
            "location": self.one(LOCATIONS),
            "useragent": self.one(["x", None]),
            "auth": self.one(AUTH_STATUSES),
            "firstname": self.one(NAMES),
            "lastname": self.one(["L", None]),
            "gender": self.one(["F", "M", None]),
            "file_date": DAY + timedelta(days=day_offset),
        }

    def record(self) -> dict:
        return {
            "song_id": self.one(SONG_IDS),
            "title": self.one(TITLES),
            "artist_id": self.one([*ARTIST_IDS[:2] * 4, *ARTIST_IDS, None]),
            "year": self.one([0, 1999, 2001, None]),
            "duration": self.one(DURATIONS),
            "artist_name": self.one(NAMES),
            "artist_location": self.one(LOCATIONS),
            "artist_latitude": self.one(COORDINATE_STRINGS),
            "artist_longitude": self.one(COORDINATE_STRINGS),
        }

    def delivered_record(self) -> dict:
        return {
            **self.record(),
            "delivery_date": DAY + timedelta(days=self.one(range(-1, 18))),
        }

    def user(self, user_id: int) -> dict:
        return {
            "user_id": user_id,
            "gender": self.one(["F", "M", None]),
            "level": self.one(LEVELS),
        }

    def play(self, unix_ts: int | None) -> dict:
        use_unix_ts = (
            unix_ts is not None
            and 0 <= unix_ts < 2 * 10**12
            and self.random.random() < 0.9
        )
        fallback_ts = self.one(
            [None, datetime(2018, 10, 20, 5), datetime(2018, 11, 4, 23)]
        )
        return {
            "unix_ts": unix_ts,
            "session_id": self.one([*range(1, 15), None]),
            "artist_id": self.one([*ARTIST_IDS, None]),
            "song_id": self.one([*SONG_IDS, "S9"]),
            "user_id": self.one([1, 1, 2, 3, 4, 5_000_000_000, None]),
            "level": self.one(LEVELS),
            "user_location": self.one(LOCATIONS),
            "user_agent": "x",
            "user_logged": "Logged In",
            "creation_timestamp": (
                datetime(1970, 1, 1) + timedelta(seconds=unix_ts // 1000)
                if use_unix_ts
                else fallback_ts
            ),
        }

    def song(self) -> dict:
        record = self.record()
        return {
            **record,
            "song_title": self.one(TITLES[:6] + [None]),
            "song_year": record["year"],
        }

    def artist(self, artist_id: str) -> dict:
        return {
            "artist_id": artist_id,
            "artist_name": self.one(["Ada", "Ada", "Zoé", "𝄞", "Bo", None]),
            "artist_location": self.one(["Oslo", "Unknown"]),
            "artist_latitude": self.one([10.5, 10.5, 10.57, -9999.0, None]),
            "artist_longitude": self.one([179.99, 179.99, -179.9, -9999.0, None]),
        }

    def time(self, unix_ts: int) -> dict:
        date_fields = {
            "ts_formatted": datetime(2018, 1, 1),
            "year_col": 2018,
            "month_col": 1,
            "day_col": 1,
        }
        return {
            "time_id": unix_ts,
            "hour_col": self.one([0, 23]),
            "day_name": self.one(["Monday", "x"]),
            **date_fields,
        }

    def line(self, line_id: int) -> dict:
        json_keys = {
            "sessionid": "sessionId",
            "userid": "userId",
            "useragent": "userAgent",
            "firstname": "firstName",
        }
        text = json.dumps(
            {json_keys.get(key, key): value for key, value in self.event().items()},
            default=str,
        )
        day = self.one(["03", "04", "06"])
        malformed_lines = (
            [text[:40], "[]", '{"ts": 1.0}', '{"sessionId": "x"}']
            if day == "04"
            else []
        )
        folder = self.one(["2018/11"] * 10 + ["2018/12", "upload", "../2018/11"])
        nested_json = '{"device": {"kind": 1, "app": "x"}, "flags": [true], "net.type": "", "net": {"type": "x"}}'
        line = self.one(
            [text] * 12 + [f" {text}\t", "", " ", "{}", nested_json, *malformed_lines]
        )
        return {
            "line_id": line_id,
            "file_path": f"log_data/{folder}/2018-11-{day}-events.json",
            "line": line,
        }

    def file(self, file_id: int) -> dict:
        record = {
            **self.record(),
            "duration": self.one([120.0, 3600, "120.0", None, "3:41"]),
        }
        text = json.dumps(
            record, indent=self.one([None, 2]), ensure_ascii=self.one([True, False])
        )
        path_template = self.one(
            ["{}.json"] * 3
            + [
                "a/b/{}",
                "_{}.json",
                ".{}",
                "{}.gz",
                "a b/c=1/{}:*.json",
                "é/{}._COPYING_",
            ]
        )
        folder = self.one(["song_data"] * 9 + ["song_data_old"])
        return {
            "file_path": f"{folder}/{path_template.format(file_id)}",
            "body": self.one([text] * 9 + ["", "\n", text[:-1]]),
        }

    def rule(self, rule_id: int) -> dict:
        return {
            "rule_id": rule_id,
            "table_name": self.one(
                ["user_tbl", "USER_TBL", "stg_log", "user_tbl ", "log_lines", None]
            ),
            "quality_rule": self.one(
                ["COUNT_OF_RECORDS"] * 4 + ["count_of_records", None]
            ),
            "min_count": self.one([-1, 0, 3, 4, None]),
        }
