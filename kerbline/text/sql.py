"""DuckDB reference SQL for the word queries, used to verify results in tests."""

DOCUMENT_WORDS = r"""
SELECT doc_id, unnest(regexp_extract_all(text, '[^\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+')) AS word
FROM documents
"""
