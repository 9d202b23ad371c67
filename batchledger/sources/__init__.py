"""Readers and writers: input tables, listing text, archive entries and dated outputs."""
