"""Structured Streaming forms of the incremental loads.

Deliveries land as numbered folders; a file-stream query picks up the new ones and applies them in
order to the stored state in ``foreachBatch``, also where several wait. Each writes its output under a
path named by its number and reads only the output of the one before, so replaying a micro-batch after
a failure reproduces the same state; the query's checkpoint remembers which deliveries are done.
"""

from starmart.streaming.loads import (
    StreamingCustomerHistory,
    StreamingSalesLoad,
    land,
    streaming_revenue_by_region,
)

__all__ = ["StreamingCustomerHistory", "StreamingSalesLoad", "land", "streaming_revenue_by_region"]
