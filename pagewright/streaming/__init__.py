"""Structured Streaming jobs: page and batch tables read as streams, merged exactly once.

Every job uses ``foreachBatch`` with a checkpoint location. A micro-batch may
be replayed after a failure, so every write a micro-batch makes is
idempotent: state tables are written as a new version named by the epoch
and published by rewriting a small pointer file last; history appends are
committed per batch id and skipped when already committed.
"""
