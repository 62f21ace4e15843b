"""Readers and writers: typed CSV landing files, the pay-type dimension, the
bulk-import file, directory snapshots, report folders and telemetry."""
