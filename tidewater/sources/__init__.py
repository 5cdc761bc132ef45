"""Readers: line feeds, message logs, landed files and external stores."""
