"""Input tables, stored crawl payloads and NDJSON landing files."""
