"""Structured Streaming jobs. Each returns a configured writer; the caller sets the trigger and starts the query.

No job uses an event-time watermark, because files can arrive weeks late and must still be processed.
"""
