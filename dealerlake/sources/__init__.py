"""Readers and writers: input tables, delimited exports, workbooks and mail attachments."""
