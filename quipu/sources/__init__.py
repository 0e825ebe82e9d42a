"""Readers and writers: the registry tables, stand-in workbooks, JDBC."""
