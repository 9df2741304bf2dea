"""Structured Streaming versions of the outbox, the live summary, due
reminders and seat admission.  Each equals its batch twin on the same rows.

Stateful sinks publish one table version per micro-batch, named after the
batch id and derived from the newest version committed before it: a
replayed batch computes its own version again, so a restart from the checkpoint
neither loses nor doubles rows.  Tables that grow with the bookings are in buckets,
and a batch rewrites only those it touches.
"""

from slotwise.streaming.common import change_stream, request_stream, run_available

__all__ = ["change_stream", "request_stream", "run_available"]
