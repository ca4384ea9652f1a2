"""Read and parse a mailbox export.

An export may contain duplicate messages. Everything here is derived from a message's own row, so
deduplication runs afterwards on the narrow results and full messages are never shuffled.
"""
