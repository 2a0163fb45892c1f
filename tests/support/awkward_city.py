"""Generate a small synthetic dataset covering the edge cases its schemas allow.

Timestamps are coarse-grained, so ties and gaps exactly equal to a threshold are common. The data is
skewed towards one camera and one vehicle. Malformed payloads and corrupt images are intentional.
"""

import math
import random
from pathlib import Path

from tests.support.building import (
    GLYPHS,
    at,
    append_table_file,
    render_image,
    message,
    photo,
)

MINUTE, HOUR, DAY = 60, 3600, 86400

SECTIONS = [
    ("R1", "North", 37.4, -42.2, 37.4011, -42.1987),
    ("r1", "North", 37.4003, -42.2001, 37.4017, -42.1993),
    ("007", None, -0.0007, -0.0009, 0.0006, 0.0004),
    ("a/b=c 'é%", "Süd", 12.0, 179.9991, 12.0013, 179.99995),
    ("", "", 37.5, -42.3, 37.5, -42.3),
    ("idle", "West", 89.9999, 10.0, 89.9991, 17.0),
]
RADARS = ["R1"] * 3 + ["r1", "007", "a/b=c 'é%", "", "unlisted"]
VEHICLES = ["000000"] * 4 + [
    "abc123",
    "ABC123",
    "123456",
    "true",
    "1e5",
    " ",
    "ü😀",
    "[x]",
    "ABC1234",
]
PLATES = ["ABC-1234"] * 5 + [
    "abc 1234",
    " ABC1234 ",
    "ABC-1284",
    "XYZ 0001",
    "äbc-1234",
    "😀BC1234",
    "-",
    "",
    None,
    "no texts found",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff",
    b"ping",
    b"null",
    b"7",
    b"[]",
    b"{}",
    b'{"a": 1',
    b"{'a': 1}",
    b'{"a": NaN}',
    b'{"a": 1,}',
    b'{"a": 01}',
    b'\xef\xbb\xbf{"a": 1}',
    b'{"a": "\t"}',
]
EDGE_CASE_LOCATIONS = [
    None,
    [],
    [1.0],
    [None, 1.0],
    [math.nan, 1.0],
    [91.0, 0.0],
    [1.0, 2.0, 3.0],
]
EDGE_CASE_VALUES = [
    None,
    "",
    "7",
    7,
    7.5,
    True,
    [],
    [1],
    [1, None],
    [1, "2"],
    [1, 2, 3],
    {"a": [1, 2]},
]


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    history = _generate_history(rng)
    photos = _photos(rng)
    urls = [
        row["image_url"] for row in history + photos if row["image_url"] is not None
    ]
    section_columns = (
        "radar_id",
        "district",
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
    )
    tables = {
        "road_sections": [dict(zip(section_columns, section)) for section in SECTIONS],
        "glyph_model": [
            {"glyph": glyph, "pixels": pixels} for glyph, pixels in GLYPHS.items()
        ],
        "vehicle_photos": photos,
        "plate_reviews": _generate_reviews(rng, urls),
        "documents": _generate_documents(rng),
    }
    tables_allowing_duplicates = {
        "telemetry_messages": _generate_telemetry(rng),
        "temperature_messages": _generate_temperatures(rng),
        "name_messages": _generate_names(rng),
        "verdict_messages": _generate_verdict_messages(rng, history),
        "verdict_history": history,
        "text_detections": _generate_detections(rng, urls),
        "city_records": _cities(rng),
        "events": _generate_events(rng),
    }
    for name, rows in tables_allowing_duplicates.items():
        tables[name] = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
    for name, rows in tables.items():
        append_table_file(data_dir, name, rng.sample(rows, len(rows)))


def _maybe_corrupt(rng: random.Random, record: dict):
    roll = rng.random()
    if roll < 0.04:
        return rng.choice(MALFORMED_PAYLOADS)
    if roll < 0.10:
        return record | {rng.choice([*record, "extra"]): rng.choice(EDGE_CASE_VALUES)}
    if roll < 0.11:
        return {name.upper(): value for name, value in record.items()}
    if roll < 0.13:
        return message(0, 0, record)["payload"] + rng.choice(
            [b" x", b"}", b"{}", b",{}", b"\n"]
        )
    return record


def _random_event_time(rng: random.Random) -> float:
    """Return an offset in seconds, usually near one of two midnights.

    About 10% of offsets are instead spread over a wider range, at five-minute intervals.
    """
    if rng.random() < 0.1:
        return DAY + 5 * MINUTE * rng.randrange(-60, 60)
    return rng.choice([DAY, 2 * DAY]) + 5 * rng.randrange(-30, 30)


def _random_delay(rng: random.Random) -> float:
    return rng.choice([0, 0, 0, 0, 5, 10, 15, 20, -5, 2 * HOUR])


def _generate_telemetry(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(2500):
        radar = rng.choice(RADARS)
        radar_sections = [section for section in SECTIONS if section[0] == radar]
        _, _, lat, lon, end_lat, end_lon = rng.choice(radar_sections * 20 + SECTIONS)
        fraction = rng.uniform(-0.3, 1.3)
        location = [lat + fraction * (end_lat - lat), lon + fraction * (end_lon - lon)]
        record = {
            "vehicle_id": rng.choice(VEHICLES),
            "speed": rng.choice([0, 5, 20, 30, 39.5, 40, 40, 40.5, 50, 90, 255, -1]),
            "location": rng.choice(
                [location] * 20 + [[0, 0], location[::-1], [12.0013, -179.9999]]
            ),
        }
        payload = _maybe_corrupt(rng, record)
        rows.append(
            message(
                i - 50,
                _random_event_time(rng),
                payload,
                _random_delay(rng),
                radar_id=radar,
            )
        )
    return rows


def _generate_temperatures(rng: random.Random) -> list[dict]:
    temps = [1, 7, 20, -99, 0, 3.0, 2**40, 2**63]
    return [
        message(
            i,
            _random_event_time(rng),
            _maybe_corrupt(rng, {"temp": rng.choice(temps)}),
            _random_delay(rng),
            sensor_id=rng.choice([1, 1, 2, None]),
        )
        for i in range(500)
    ]


def _generate_names(rng: random.Random) -> list[dict]:
    names = [
        "Ana",
        "Ana",
        "",
        " x ",
        "é",
        "😀",
        'a"b\\c\n',
        "12",
        "null",
        "{}",
        "\0",
        "z" * 5000,
    ]
    return [
        message(
            n,
            _random_event_time(rng),
            _maybe_corrupt(rng, {"nombre": rng.choice(names)}),
        )
        for n in range(300)
    ]


def _generate_history(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(1500):
        seconds = -DAY * rng.choice([8, 9, 15, 22, 23, 50]) + HOUR * rng.choice(
            [0, 0, 1, 23]
        )
        seconds += rng.choice(
            [0, 5, 6, 10, 60, 70, 130, 15 * MINUTE, 30 * MINUTE, 0.25]
        )
        speed = rng.choice(
            [30.0, 40.0, 40.2336, 41.0, 50.0, 88.0, math.nan, math.inf, None]
        )
        location = [
            rng.choice([37.41, -0.05, 90.0]),
            rng.choice([-42.275, 0.0, -180.0]),
        ]
        rare_id = rng.randrange(60)
        is_rare = rng.random() < 0.2
        rows.append(
            {
                "verdict_id": i - 20,
                "radar_id": rng.choice(RADARS),
                "vehicle_id": (
                    f"v{rare_id}" if is_rare else rng.choice([*VEHICLES, "", None])
                ),
                "event_time": at(seconds),
                "avg_speed": speed,
                "coordinates": rng.choice([location] * 9 + EDGE_CASE_LOCATIONS),
                "is_ticketed": rng.choice([True, True, False, None]),
                "license_plate": (
                    f"RAR-{rare_id + rng.choice([0, 0, 0, 1]):04}"
                    if is_rare
                    else rng.choice(PLATES)
                ),
                "image_url": rng.choice(
                    [f"old/{rng.randrange(900)}"] * 6 + ["old/0", "", None]
                ),
            }
        )
    return rows


def _generate_verdict_messages(rng: random.Random, history: list[dict]) -> list[dict]:
    rows = []
    for i in range(900):
        history_row = rng.choice(history)
        seconds = -DAY * rng.randrange(1, 5) + 20 * MINUTE * rng.randrange(-4, 5)
        if rng.random() < 0.2:
            seconds = (history_row["event_time"] - at(0)).total_seconds()
        record = {
            "radar_id": history_row["radar_id"],
            "vehicle_id": history_row["vehicle_id"],
            "avg_speed": rng.choice([30, 41.5, 60]),
            "coordinates": [1, 2.5],
            "is_Ticketed": rng.random() < 0.6,
            "license_plate": rng.choice([*PLATES, 1234, "1234", ["ABC-1234"]]),
        }
        rows.append(
            message(i, seconds, _maybe_corrupt(rng, record), _random_delay(rng))
        )
    return rows


def _photos(rng: random.Random) -> list[dict]:
    plate_image = render_image("TAXI", " ABC-1234")
    images = [plate_image] * 3 + [
        render_image("XYZ 0001 ABC1234"),
        render_image("UNIT 5521"),
        render_image("   ", " "),
        None,
        b"",
        plate_image[:-1],
        plate_image + b"\0",
        b"P4\n0 8\n",
        b"P4\n4 16\n" + bytes(8),
        b"P4\n8 8\n" + bytes(range(8)),
        b"\x89PNG",
    ]
    return [
        photo(
            i,
            _random_event_time(rng),
            rng.choice([*VEHICLES, None]),
            rng.choice(images),
            rng.choice(RADARS),
            rng.choice([1, 605, 615, 620, HOUR]),
        )
        for i in range(900)
    ]


def _generate_reviews(rng: random.Random, urls: list[str]) -> list[dict]:
    plate_positions = [{"band": 1, "cell": 1}] * 5 + [
        None,
        {"band": None, "cell": 0},
        {"band": 9, "cell": 0},
        {"band": 0, "cell": 99},
        {"band": -1, "cell": -1},
    ]
    return [
        {
            "review_id": i,
            "image_url": rng.choice([*urls, "unknown"]),
            "reviewed_at": at(DAY * rng.randrange(3)),
            "plate": rng.choice(PLATES),
            "plate_at": rng.choice(plate_positions),
        }
        for i in range(900)
    ]


def _generate_detections(rng: random.Random, urls: list[str]) -> list[dict]:
    texts = [
        *PLATES,
        "xABC-1234",
        "éABC-1234é",
        "ABC-12345",
        "ABC_1234",
        "ABC\n1234",
        "ABC-١٢٣٤",
    ]
    return [
        {
            "detection_id": i,
            "image_url": rng.choice(urls),
            "detected_at": at(rng.randrange(2)),
            "texts": rng.choice(
                [None] + [rng.choices(texts, k=size) for size in range(4)]
            ),
        }
        for i in range(900)
    ]


def _cities(rng: random.Random) -> list[dict]:
    return [
        {
            "feed": rng.choice(["atlas", "atlas", "census", "Atlas", ""]),
            "country": rng.choice(
                ["Avrenia"] * 4 + ["Avrenia ", "Cazuvia", "", None, f"c{n}"]
            ),
            "city": rng.choice(["a", "B", "é", "é", "～", "😀", "", None]),
        }
        for n in range(200)
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    values_by_user = {
        1: [1.5, -2.0, None],
        2: [None],
        3: [math.nan, 1.0],
        None: [math.inf, 4.0],
    }
    users = rng.choices(list(values_by_user), k=60)
    return [
        {"event_id": i // 2, "user_id": user, "value": rng.choice(values_by_user[user])}
        for i, user in enumerate(users)
    ]


def _generate_documents(rng: random.Random) -> list[dict]:
    words = ["the"] * 9 + [
        "The",
        "straße,",
        "más",
        "😀",
        "zero\N{ZERO WIDTH SPACE}width",
        "1.5",
    ]
    separators = [" "] * 5 + [
        "  ",
        "\n",
        "\r\n",
        "\n\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{EM SPACE}",
    ]
    texts = [None, "", " \n "] + [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(size))
        for size in range(1, 40)
    ]
    return [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
