"""Byte-level decoding helpers for Arrow tasks, covering what Spark expressions cannot do.

This decoding is inherently sequential: the offset of an event, value or nested document is known only after the
previous one has been read. Fields at computable offsets are parsed by ``rowtide.functions.event_bodies`` instead.
"""
