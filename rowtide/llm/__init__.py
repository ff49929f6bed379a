"""Text corpus preprocessing for language model training: filtering, scoring, deduplication, mixing and packing.

Each document is a row with ``doc_id`` and ``text`` columns; some operators also use ``lang`` and ``source``. Each
operator documents how it handles nulls, empty texts and duplicate rows. Texts are always read in full, empty input
produces empty output, and extra columns never conflict with internal ones, regardless of their names.
"""
