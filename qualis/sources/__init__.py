"""Readers and writers: named tables, entity files, configuration, contracts and sinks."""
