"""Readers and writers: tables folders, the raw zone, snapshots, quarantine and audit."""
