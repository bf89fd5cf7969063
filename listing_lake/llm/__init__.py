"""Operators that turn crawled pages and text into training data for language models.

Each module defines one operator and ends with a ``(spark, data_dir)`` query that applies it to a
whole table. Operators read the columns ``doc_id`` and ``text``, or ``url`` and ``html``. Those that
add columns pass all other columns through, and overwrite any existing column with the same name.
"""
