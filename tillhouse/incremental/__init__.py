"""Tables that are updated incrementally, one batch at a time, instead of being rebuilt.

Each merge writes only the rows that its batch changes. Merges are idempotent: replaying a batch is
a no-op, and a merge interrupted between writes is completed by rerunning it.
"""
