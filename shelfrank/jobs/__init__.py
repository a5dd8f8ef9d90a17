"""End-to-end jobs that take paths. ``python -m shelfrank`` runs them from the command line."""
