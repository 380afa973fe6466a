"""Streaming jobs that update tables incrementally as files arrive.

Each stream processes the data that has arrived since its last run and then stops, so it can be
scheduled as often as the bulletin requires. Checkpoints are stored next to the tables, and an
interrupted run can simply be restarted. If a checkpoint or table is lost, the stream replays its
input without double counting. The archive is immutable, so the first run persists whatever a
stream needs from it and later runs do not scan it.
"""
