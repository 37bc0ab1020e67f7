"""Readers and writers: raw invoice tables, exported workbooks and stored layers."""
