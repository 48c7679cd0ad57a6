"""Readers and writers: landed lines, topic codes, saved text models, stage outputs."""
