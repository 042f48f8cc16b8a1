"""Readers and writers: typed tables, workbooks, CSV sheets and published results."""
