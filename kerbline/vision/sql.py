"""DuckDB reference SQL for text and plate recognition, used to verify results in tests."""

from kerbline.functions.sql import extract_plate

PHOTO_TEXTS = """
headed AS (
    SELECT photo_id, hex(image_bytes) AS digits,
           regexp_extract(hex(image_bytes), '^50340A((?:3[0-9])+)20((?:3[0-9])+)0A', ['w', 'h'])
           AS size
    FROM vehicle_photos),
sized AS (
    SELECT photo_id, substr(digits, 11 + len(size.w) + len(size.h)) AS body,
           try_cast(decode(unhex(size.w)) AS INTEGER)::BIGINT AS width,
           try_cast(decode(unhex(size.h)) AS INTEGER)::BIGINT AS height
    FROM headed),
readable AS (
    SELECT * FROM sized
    WHERE width > 0 AND height > 0 AND width % 8 = 0 AND height % 8 = 0
      AND len(body) = width * height // 4),
cells AS (
    SELECT photo_id, i // width AS band, i % (width // 8) AS cell,
           ('0x' || string_agg(byte, '' ORDER BY i))::UBIGINT AS ink
    FROM (SELECT photo_id, width, unnest(range(len(body) // 2)) AS i,
                 unnest(regexp_extract_all(body, '..')) AS byte FROM readable)
    GROUP BY ALL),
characters AS (
    SELECT photo_id, band, cell,
           chr((min(bit_count(xor(ink, ('0x' || hex(pixels))::UBIGINT))::BIGINT * 2000000
                    + unicode(glyph)) % 2000000)::INTEGER) AS glyph
    FROM cells, glyph_model GROUP BY ALL),
bands AS (
    SELECT photo_id, band, trim(string_agg(glyph, '' ORDER BY cell), ' ') AS text
    FROM characters GROUP BY ALL),
photo_texts AS (
    SELECT photo_id, coalesce(list(text ORDER BY band) FILTER (text <> ''), []) AS texts
    FROM bands GROUP BY ALL)"""

TEXTS_IN_PHOTOS = f"""
WITH {PHOTO_TEXTS}
SELECT photo_id, texts FROM vehicle_photos LEFT JOIN photo_texts USING (photo_id)
"""

PLATES_IN_DETECTIONS = f"""
SELECT DISTINCT detection_id, image_url, {extract_plate("texts")} AS license_plate FROM text_detections
"""
