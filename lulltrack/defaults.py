"""Default limits shared by all jobs. All durations are in milliseconds."""

# A session expires once its key has been inactive for longer than this.
IDLE_TIMEOUT_MS = 180_000

# Trigger interval for streaming jobs, which is also the granularity of session expiry.
TICK_MS = 10_000

# Allowed lateness: the maximum delay between event time and arrival for an on-time event.
LATENESS_MS = 10_000

# Maximum bytes of input files per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES = 4 * 2**30
