"""Readers for raw log lines, the typed log, the app dictionary and the app name store."""
