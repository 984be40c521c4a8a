"""Text corpus preparation for LLM training: filtering, deduplication, scrubbing and packing.

Every operator takes a DataFrame with the columns `doc_id` and `text`. `README.md` in this folder
describes them, and `queries` applies each one to a folder of Parquet tables.
"""
