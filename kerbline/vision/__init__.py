"""Text and licence plate recognition (OCR) for photos."""
