"""Deduplicated bars and the summaries built from them.

A bar can have any number of duplicates, so they are reduced before a shuffle, or split across
tasks when all are needed. After deduplication, a symbol has at most 1,440 bars per day and one
daily row per date, so both are safe window partitions however active the symbol is.
"""
