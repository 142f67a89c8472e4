"""Structured Streaming jobs that keep warehouse tables up to date.

Snapshots can arrive arbitrarily late, so a watermark could never evict state. State is therefore stored in
tables rather than in executor state stores. Each micro-batch is reduced with a batch aggregation, which
partially aggregates hot keys before the shuffle, and is then appended. The appended data is merged on read and
periodically compacted, so write volume scales with the batch size rather than the total state size.
"""
