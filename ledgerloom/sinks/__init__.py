"""Sinks: COPY-ready CSV text, sandbox copies, keyed and read-optimised rewrites, JDBC."""
