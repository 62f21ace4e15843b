"""Structured Streaming jobs: usage reports kept current as files land,
directory writes applied per micro-batch, and lookups resolved, labelled and
published as they arrive. Each job checkpoints, so a restart resumes without
recounting input, and each has a command-line entry point that runs until
stopped."""
