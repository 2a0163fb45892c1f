"""DuckDB equivalents of the column expressions, used to test the Spark jobs."""


def window_start(timestamp: str, seconds: int, steps_back: str = "0") -> str:
    step_micros = seconds * 1_000_000
    aligned = f"epoch_us({timestamp}) - ((epoch_us({timestamp}) % {step_micros}) + {step_micros}) % {step_micros}"
    return f"make_timestamptz({aligned} - {steps_back} * {step_micros})"


def metres(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(least(1, greatest(0,
        pow(sin(radians({other_lat} - {lat}) / 2), 2) + cos(radians({lat}))
        * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2))))))"""


def normalise_plate(plate: str) -> str:
    return f"""nullif(translate(nullif({plate}, 'no texts found'),
        'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')"""


def extract_plate(texts: str) -> str:
    return rf"""CASE WHEN len({texts}) = 0 THEN 'no texts found' ELSE nullif(regexp_extract(
        array_to_string({texts}, chr(10)), '\b[A-Z]{{3}}[- ]?[0-9]{{4}}\b'), '') END"""
