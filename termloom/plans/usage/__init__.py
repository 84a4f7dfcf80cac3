"""Teacher workload and venue utilisation reports."""
