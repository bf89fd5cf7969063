"""Structured Streaming versions of the ingestion steps.

None of the jobs uses a watermark, because files can arrive weeks late and must still be processed.
Each job stores its result in a versioned table, and a micro-batch upserts only the affected keys.
"""
