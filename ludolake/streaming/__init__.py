"""Structured Streaming jobs that process input files as they arrive.

Rows may be duplicated or arbitrarily late, so no job uses a watermark: results do not depend on
batching, order or delay. Each micro-batch writes to its own folder and reads only the output of
earlier batches, so replaying a batch after a restart is idempotent.

``queries`` contains the entry points, and ``sql`` defines their expected results for the tests.
"""
